"""Suffix arrays by induced sorting, in numpy, and common prefixes in text order."""

from __future__ import annotations

import numpy as np

from storefront.llm.textbytes import prefix_hashes, substring_hashes

#: Longest common prefix that common_prefixes() tells apart.
MAX_PREFIX = 127
#: Recursion stops at strings of more different symbols: a pass visits each symbol in turn.
RECURSION_SYMBOLS = 2_000


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the end counts as smallest."""
    rises = np.zeros(len(text), bool)
    step = np.sign(np.diff(text.astype(np.int64)))
    rises[:-1] = step > 0
    decided = np.r_[np.where(step != 0, np.arange(len(step)), len(text) - 1), len(text) - 1]
    return rises[np.minimum.accumulate(decided[::-1])[::-1]]


def _place(order: np.ndarray, edge: np.ndarray, items: np.ndarray, symbols: np.ndarray, way: int) -> None:
    """Put items into their symbols' buckets, in turn, from the edge inwards."""
    by = np.argsort(symbols, kind="stable")
    found, first, count = np.unique(symbols[by], return_index=True, return_counts=True)
    nth = np.arange(len(by)) - np.repeat(first, count)
    order[np.repeat(edge[found], count) + way * nth] = items[by]
    edge[found] += way * count


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray, symbols: int) -> np.ndarray:
    """The order of all suffixes, given the order of the leftmost smaller ones (seeds)."""
    sizes = np.bincount(text, minlength=symbols)
    start = np.cumsum(sizes) - sizes
    order = np.full(len(text), -1)
    head, seed_bounds = start.copy(), np.searchsorted(text[seeds], np.arange(symbols + 1))

    def larger_before(items: np.ndarray) -> None:
        items = items[items > 0] - 1
        items = items[~small[items]]
        if len(items):
            _place(order, head, items, text[items], 1)

    last = len(text) - 1  # the suffix of one symbol follows the empty one
    _place(order, head, np.array([last]), text[[last]], 1)
    for symbol in np.flatnonzero(sizes).tolist():
        done = start[symbol]
        while done < head[symbol]:
            items, done = order[done : head[symbol]].copy(), head[symbol]
            larger_before(items)
        larger_before(seeds[seed_bounds[symbol] : seed_bounds[symbol + 1]])
    tail = start + sizes - 1

    def smaller_before(items: np.ndarray) -> None:
        items = items[items > 0] - 1
        items = items[small[items]]
        if len(items):
            _place(order, tail, items, text[items], -1)

    for symbol in np.flatnonzero(sizes).tolist()[::-1]:
        done = start[symbol] + sizes[symbol] - 1
        while done > tail[symbol]:
            items, done = order[tail[symbol] + 1 : done + 1][::-1].copy(), tail[symbol]
            smaller_before(items)
        smaller_before(order[start[symbol] : head[symbol]][::-1])
    return order


def _by_doubling(text: np.ndarray) -> np.ndarray:
    """Suffix order by ranks of prefixes of 1, 2, 4, ... symbols."""
    rank, width = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-width] = rank[width:] + 1
        key = rank * (len(rank) + 1) + after
        order = np.argsort(key, kind="stable")
        fresh = np.r_[0, np.diff(key[order]) != 0]
        rank[order] = np.cumsum(fresh)
        if rank[order[-1]] == len(rank) - 1:
            return order
        width *= 2


def suffix_array(text: np.ndarray, symbols: int = 256) -> np.ndarray:
    """Start positions of all suffixes of an integer string, in sorted order."""
    if len(text) < 3:
        return np.array(sorted(range(len(text)), key=lambda i: text[i:].tolist()), np.int64)
    small = _smaller_than_next(text)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(leftmost) < 2:
        return _induce(text, small, leftmost, symbols)
    # Sorting by first symbol, then inducing, sorts the substrings between leftmost ones.
    seeds = leftmost[np.argsort(text[leftmost], kind="stable")]
    rough = _induce(text, small, seeds, symbols)
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    ranked = rough[is_leftmost[rough]]
    end = np.zeros(len(text), np.int64)
    end[leftmost] = np.r_[leftmost[1:] + 1, len(text)]
    keys = substring_hashes(prefix_hashes(text), ranked, end[ranked])
    names = np.zeros(len(text), np.int64)
    names[ranked] = np.r_[0, np.cumsum((keys[1:] != keys[:-1]) | (end[ranked[1:]] == len(text)) | (end[ranked[:-1]] == len(text)))]
    reduced = names[leftmost]
    kinds = int(reduced.max()) + 1
    if kinds == len(reduced):
        inner = np.argsort(reduced)
    elif kinds <= RECURSION_SYMBOLS:
        inner = suffix_array(reduced, kinds)
    else:
        inner = _by_doubling(reduced)
    return _induce(text, small, leftmost[inner], symbols)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Permuted common prefixes: what each suffix shares with the one sorted before it.

    Indexed by text position; lengths over MAX_PREFIX count as that.
    """
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    at = np.flatnonzero(before >= 0)
    other, length = before[at], np.zeros(len(at), np.int64)
    sums = prefix_hashes(text)
    step = (MAX_PREFIX + 1) // 2
    while step:
        fits = np.flatnonzero(np.maximum(at, other) + length + step <= len(text))
        a, b = at[fits] + length[fits], other[fits] + length[fits]
        same = substring_hashes(sums, a, a + step) == substring_hashes(sums, b, b + step)
        length[fits[same]] += step
        step //= 2
    out = np.zeros(len(text), np.int64)
    out[at] = length
    return out

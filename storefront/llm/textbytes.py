"""Texts of an Arrow batch as numpy arrays: bytes, words, word shingles.

All functions work on runs of whole texts of about half a megabyte, so the memory of
a task does not depend on how many rows a batch holds; only a single longer text
makes a longer run. A word is a maximal run of ASCII letters, digits and
non-ASCII bytes; words that differ only in Unicode case are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_FOLD = np.zeros(256, np.uint8)
for _first, _last in ((48, 57), (97, 122), (128, 255)):
    _FOLD[_first : _last + 1] = np.arange(_first, _last + 1)
_FOLD[65:91] = np.arange(97, 123)

#: The first two bytes of every non-ASCII letter that has a lower case. All cased letters lie below U+20000.
_CAPITAL = np.zeros((256, 256), bool)
for _letter in filter(lambda c: c != c.lower(), map(chr, range(128, 0x20000))):
    _CAPITAL[tuple(_letter.encode()[:2])] = True


class Texts(NamedTuple):
    """Consecutive rows of a batch: row `first + i` is data[bounds[i]:bounds[i + 1]]."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


class Words(NamedTuple):
    """Words of a run of texts: row, byte span and 64-bit hash of each."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def runs_of_texts(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[Texts]:
    """Cut a text or binary column into runs of whole texts; null reads as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    _, offsets, values = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + run_bytes, "right")) - 1
        last = min(n, max(first + 1, last))
        yield Texts(first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64; kept up to the usual run length."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 2 * RUN_BYTES), base, np.uint64)
        have[0] = 1
        np.cumprod(have, out=have)
        if n <= 2 * RUN_BYTES:
            _powers[base] = have
    return have[:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums; substring_hashes() reads any substring's hash from them."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of data[start:end], equal for equal substrings wherever they stand."""
    return mixed((sums[end] - sums[start]) * powers(_BASE_INVERSE, len(sums))[start])


def _fold_capitals(data: np.ndarray, words: Words) -> None:
    """Hash words with non-ASCII capitals by their lower case, which may have another length."""
    at = np.flatnonzero(data[:-1] >= 0xC2)
    at = at[_CAPITAL[data[at], data[at + 1]]]
    if not len(at):
        return
    which = np.unique(np.searchsorted(words.start, at, "right") - 1)
    spans = zip(words.start[which].tolist(), words.end[which].tolist())
    raw = data.tobytes()
    lower = [raw[a:b].decode("utf-8", "surrogateescape").lower().encode("utf-8", "surrogateescape") for a, b in spans]
    bounds = np.cumsum([0, *map(len, lower)])
    sums = prefix_hashes(np.frombuffer(b"".join(lower), np.uint8))
    words.hash[which] = substring_hashes(sums, bounds[:-1], bounds[1:])


def words_of(texts: Texts) -> Words:
    folded = _FOLD[texts.data]
    inside = folded != 0
    before = np.zeros(len(folded), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(folded), bool)
    after[:-1] = inside[1:]
    filled = texts.bounds[:-1][np.diff(texts.bounds) > 0]
    before[filled] = False
    after[filled[1:] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    row = np.searchsorted(texts.bounds, start, "right") - 1
    words = Words(row, start, end, substring_hashes(prefix_hashes(folded), start, end))
    _fold_capitals(texts.data, words)
    return words


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of each run of `size` words inside one text."""
    n = len(words.row) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words.hash[i : i + n]
    first = np.flatnonzero(words.row[:n] == words.row[size - 1 :])
    return first, mixed(total[first])


def weighted_elements(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, element) pairs, sorted; a shingle that occurs w times gives w elements.

    The elements that two texts share, over those that either has, is then their
    weighted Jaccard similarity with occurrence counts as weights. A text of fewer
    than `size` words has one shingle, all its words; a text without words has none.
    """
    words = words_of(texts)
    first, hashes = shingles_of(words, size)
    row = words.row[first]
    counts = np.bincount(words.row, minlength=texts.rows)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        at = np.cumsum(counts) - counts
        whole = np.zeros(len(short), np.uint64)
        for i in range(size - 1):
            has = counts[short] > i
            whole[has] = whole[has] * np.uint64(_BASE) + words.hash[at[short[has]] + i]
        row, hashes = np.concatenate([row, short]), np.concatenate([hashes, mixed(whole)])
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.arange(len(row))
    nth = at - np.maximum.accumulate(np.where(fresh, at, 0))
    return row, mixed(hashes + nth.astype(np.uint64) * np.uint64(_BASE))

"""Find benchmark items that leaked into documents.

A window of a document is compared with an item of the same number of words. Windows
are placed wherever a document shares a five-word shingle with an item, as no other
window can be similar. SimHash fingerprints of these windows are looked up by parts in
a Hamming index of the items: two fingerprints within the radius agree, up to
PART_RADIUS bits, in one of their parts, so none is missed. Items found are then
compared exactly, by weighted shingle similarity.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.textbytes import Texts, runs_of_texts, shingles_of, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
PARTS = 8
PART_RADIUS = 2
RADIUS = PARTS * (PART_RADIUS + 1) - 1
ITEMS_PER_PASS = 20_000
_NEAR = [sum(1 << b for b in bits) for n in range(PART_RADIUS + 1) for bits in combinations(range(8), n)]


class Leak(NamedTuple):
    """An item found in a text, and where its best window lies."""

    item: int
    similarity: float
    start_byte: int
    end_byte: int


def fingerprint(weights: Counter) -> int:
    """64-bit SimHash of weighted shingles."""
    keys = np.fromiter(weights, np.uint64, len(weights))
    bits = np.unpackbits(keys.view(np.uint8)).reshape(len(keys), 64).astype(np.int64)
    votes = np.fromiter(weights.values(), np.int64, len(weights)) @ (2 * bits - 1)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "big")


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity, with occurrence counts as weights."""
    return (a & b).total() / max(1, (a | b).total())


class BenchmarkIndex:
    """Items by shingle, to place windows, and by fingerprint part, to look windows up."""

    def __init__(self, texts: list[str]):
        self.weights: list[Counter] = []
        self.prints: list[int] = []
        self.places: dict[int, set[tuple[int, int]]] = defaultdict(set)
        self.parts: dict[tuple[int, int, int], list[int]] = defaultdict(list)
        for item, text in enumerate(texts):
            raw = np.frombuffer(text.encode(), np.uint8)
            words = words_of(Texts(0, raw, np.array([0, len(raw)])))
            first, keys = shingles_of(words, SHINGLE_WORDS)
            self.weights.append(Counter(keys.tolist()))
            self.prints.append(fingerprint(self.weights[-1]) if len(keys) else 0)
            for at, key in zip(first.tolist(), keys.tolist()):
                self.places[key].add((at, len(words.row)))
            for part in range(PARTS) if len(keys) else ():
                self.parts[len(words.row), part, self.prints[-1] >> 8 * part & 255].append(item)
        self.keys = np.sort(np.fromiter(self.places, np.uint64, len(self.places)))
        self.marks = np.zeros(1 << 20, bool)
        self.marks[(self.keys >> np.uint64(44)).astype(np.int64)] = True

    def within_radius(self, size: int, print_: int) -> set[int]:
        """All items of `size` words whose fingerprint differs in at most RADIUS bits."""
        near = set()
        for part in range(PARTS):
            value = print_ >> 8 * part & 255
            for change in _NEAR:
                near.update(self.parts.get((size, part, value ^ change), ()))
        return {item for item in near if (self.prints[item] ^ print_).bit_count() <= RADIUS}

    def leaks(self, texts: Texts) -> Iterator[tuple[int, Leak]]:
        """(row, leak) for each text and item of at least SIMILARITY; the best window counts."""
        words = words_of(texts)
        first, keys = shingles_of(words, SHINGLE_WORDS)
        maybe = np.flatnonzero(self.marks[(keys >> np.uint64(44)).astype(np.int64)])
        maybe = maybe[np.isin(keys[maybe], self.keys)]
        ends = np.searchsorted(words.row, np.arange(texts.rows), "right")
        starts = np.searchsorted(words.row, np.arange(texts.rows), "left")
        windows: Counter = Counter()
        for i in maybe.tolist():
            row = int(words.row[first[i]])
            for offset, size in self.places[int(keys[i])]:
                at = max(int(starts[row]), min(int(first[i]) - offset, int(ends[row]) - size))
                windows[row, at, min(size, int(ends[row]) - at), size] += 1
        best: dict[tuple[int, int], Leak] = {}
        for (row, at, length, size), shared in windows.items():
            # A word put in or left out costs four shingles or more, so a similar window
            # is made of few aligned stretches, and the longest holds an average share.
            if shared * (1 + size // 20) < SIMILARITY * (size - SHINGLE_WORDS + 1):
                continue
            a, b = np.searchsorted(first, [at, at + length - SHINGLE_WORDS + 1])
            weights = Counter(keys[a:b].tolist())
            for item in self.within_radius(size, fingerprint(weights)) if weights else ():
                alike = similarity(weights, self.weights[item])
                if alike >= SIMILARITY and alike > best.get((row, item), Leak(item, 0.0, 0, 0)).similarity:
                    base = texts.bounds[row]
                    best[row, item] = Leak(item, alike, int(words.start[at] - base), int(words.end[at + length - 1] - base))
        for (row, _), leak in best.items():
            yield row, leak


def find_leaks(documents: DataFrame, benchmark: DataFrame, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """doc_id, item_id, similarity, start_byte, end_byte: one row per document and leaked item.

    Whole texts are searched. Items go to the executors in passes of at most
    `items_per_pass`, so a benchmark of any size can be searched for. Null and empty texts
    and items of fewer than five words match nothing; repeated rows are reported each.
    """
    spark = documents.sparkSession
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    passes = (items.count() - 1) // items_per_pass + 1
    schema = "doc_id long, item_id long, similarity double, start_byte int, end_byte int"
    found = spark.createDataFrame([], schema)
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        shared = spark.sparkContext.broadcast([(r.item_id, r.text) for r in part])

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = BenchmarkIndex([text for _, text in shared.value])
            for batch in batches:
                rows = [
                    (batch["doc_id"][texts.first + row].as_py(), shared.value[leak.item][0], *leak[1:])
                    for texts in runs_of_texts(batch["text"])
                    for row, leak in index.leaks(texts)
                ]
                columns = zip(*rows) if rows else [[]] * 5
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), kind) for c, kind in zip(columns, kinds)],
                    ["doc_id", "item_id", "similarity", "start_byte", "end_byte"],
                )

        found = found.unionByName(documents.select("doc_id", "text").mapInArrow(run, schema))
    return found

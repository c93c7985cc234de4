"""Cut passages that stand earlier in the corpus already, byte by byte.

Every window of `size` bytes is anchored at the least hash among the shorter strings in
it, so equal windows share an anchor, whatever surrounds them. Only anchors that occur
again matter. Where all copies also agree in their surroundings (one fragment), the
first stays. Where they differ, the different fragments of an anchor meet in one shard;
its suffix array, built by induced sorting, and the common prefixes of neighbouring
suffixes tell which windows are equal and where each stands first. An anchor with more
fragments than a shard holds, as in a phrase that much of the corpus shares, has its
windows compared by hash instead, so no task has to hold them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront.llm.suffix_array import MAX_PREFIX, common_prefixes, suffix_array
from storefront.llm.textbytes import prefix_hashes, runs_of_texts, substring_hashes
from storefront.session import materialize

SIZE = 100
ANCHOR_BYTES = 40
SHARD_BYTES = 1 << 20
_PLACE = np.uint64((1 << 28) - 1)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` neighbours."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()[width - 1 : width - 1 + n]
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:n]
    return np.minimum(ahead, behind)


def _anchors(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in runs_of_texts(batch["text"]):
                if len(texts.data) < size:
                    continue
                sums = prefix_hashes(texts.data)
                at = np.arange(len(texts.data) - ANCHOR_BYTES + 1)
                keys = substring_hashes(sums, at, at + ANCHOR_BYTES)
                # The place in the low bits makes the leftmost of equal strings the anchor.
                least = sliding_least(keys & ~_PLACE | at.astype(np.uint64), size - ANCHOR_BYTES + 1)
                place = (least & _PLACE).astype(np.int64)
                row = np.searchsorted(texts.bounds, np.arange(len(place)), "right") - 1
                inside = np.arange(len(place)) + size <= texts.bounds[row + 1]
                fresh = np.ones(len(place), bool)
                fresh[1:] = (place[1:] != place[:-1]) | (row[1:] != row[:-1])
                first = np.flatnonzero(fresh & inside)
                windows = np.add.reduceat(inside.astype(np.int64), np.flatnonzero(fresh))[inside[fresh]] if len(first) else first
                fragment = substring_hashes(sums, first, first + windows + size - 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[place[first]].view(np.int64)), pa.array(fragment.view(np.int64)),
                        batch["doc_id"].take(pa.array(texts.first + row[first])),
                        pa.array((first - texts.bounds[row[first]]).astype(np.int32)), pa.array(windows.astype(np.int32)),
                    ],
                    ["anchor", "fragment", "doc_id", "start", "windows"],
                )

    return run


def _cut_fragments(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The bytes of each wanted fragment, from texts with a list of their places."""
    for batch in batches:
        places = batch["places"]
        owner = np.repeat(np.arange(batch.num_rows), places.value_lengths().to_numpy(zero_copy_only=False))
        flat = places.flatten()
        texts = [t.as_buffer() if t.is_valid else b"" for t in batch["text"].cast(pa.large_binary())]
        spans = zip(owner.tolist(), flat.field("start").to_pylist(), flat.field("windows").to_pylist())
        data = pa.array([memoryview(texts[i])[a : a + n + size - 1].tobytes() for i, a, n in spans], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [flat.field("anchor"), batch["doc_id"].take(pa.array(owner)), flat.field("start"), data],
            ["anchor", "doc_id", "start", "data"],
        )


def repeated_windows(doc_ids: np.ndarray, starts: np.ndarray, data: list[bytes], size: int) -> list[tuple[int, int, int]]:
    """(fragment, offset, windows) of the runs of windows that stand earlier in another fragment."""
    bounds = np.cumsum([0, *map(len, data)])
    text = np.frombuffer(b"".join(data), np.uint8)
    order = suffix_array(text)
    prefix = common_prefixes(text, order)
    owner = np.repeat(np.arange(len(data)), np.diff(bounds))
    inside = np.arange(len(text)) + size <= bounds[owner + 1]
    when = np.unique(doc_ids, return_inverse=True)[1][owner] << 32 | (starts[owner] + np.arange(len(text)) - bounds[owner])
    when = np.where(inside, when, np.iinfo(np.int64).max)
    groups = np.flatnonzero(np.r_[True, prefix[order[1:]] < size])
    earliest = np.empty(len(text), np.int64)
    earliest[order] = np.repeat(np.minimum.reduceat(when[order], groups), np.diff(np.r_[groups, len(text)]))
    again = inside & (when > earliest)
    edge = np.diff(np.r_[False, again, False].astype(np.int8))
    first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    return list(zip(owner[first].tolist(), (first - bounds[owner[first]]).tolist(), (last - first).tolist()))


def _compare_fragments(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Suffix arrays over about SHARD_BYTES of fragments each; an anchor's fragments stay together."""

    def found(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        ids, starts = rows["doc_id"].to_numpy(), rows["start"].to_numpy()
        runs = repeated_windows(ids, starts, rows["data"].to_pylist(), size)
        fragment, offset, windows = np.array(runs, np.int64).reshape(-1, 3).T
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[fragment]), pa.array((starts[fragment] + offset).astype(np.int32)), pa.array(windows.astype(np.int32))],
            ["doc_id", "start", "windows"],
        )

    held, held_bytes = [], 0
    for batch in batches:
        anchor = batch["anchor"].to_numpy()
        sizes = np.cumsum(pc.binary_length(batch["data"]).to_numpy())
        at = 0
        for edge in np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]]).tolist():
            same = edge == 0 and held and held[-1]["anchor"][-1].as_py() == anchor[0]
            if held_bytes + (sizes[edge - 1] if edge else 0) - (sizes[at - 1] if at else 0) >= SHARD_BYTES and not same:
                yield found([*held, batch.slice(at, edge - at)] if edge > at else held)
                held, held_bytes, at = [], 0, edge
        held.append(batch.slice(at))
        held_bytes += int(sizes[-1] - (sizes[at - 1] if at else 0)) if len(sizes) else 0
    if held:
        yield found(held)


def _hash_windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Each window of the wanted fragments as the hashes of its two halves, 128 bits in all."""
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary()).fill_null(b"")
        for row in range(batch.num_rows):
            data = np.frombuffer(texts[row].as_buffer(), np.uint8)
            places = batch["places"][row].values
            start, count = (places.field(name).to_numpy().astype(np.int64) for name in ("start", "windows"))
            at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
            at = at[at + size <= len(data)]
            sums = prefix_hashes(data)
            head, tail = substring_hashes(sums, at, at + size // 2), substring_hashes(sums, at + size // 2, at + size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(head.view(np.int64)), pa.array(tail.view(np.int64)), pa.repeat(batch["doc_id"][row], len(at)), pa.array(at.astype(np.int32))],
                ["head", "tail", "doc_id", "start"],
            )


def _later_windows(windows: DataFrame) -> DataFrame:
    """The windows that stand earlier too, however many are equal."""
    place = F.struct("doc_id", "start")
    first = windows.groupBy("head", "tail").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies"))
    first = materialize(first.where("copies > 1").drop("copies"), "first-windows")
    return windows.join(first, ["head", "tail"]).where(place > F.col("first")).select("doc_id", "start", F.lit(1).alias("windows"))


def earlier_passages(documents: DataFrame, size: int = SIZE) -> DataFrame:
    """doc_id, start, windows: runs of windows of `size` bytes that also start earlier.

    Earlier means in a document of smaller doc_id, or in the same one at a smaller start.
    Rows of equal doc_id count as one place and are not held against each other.
    """
    if not ANCHOR_BYTES < size <= MAX_PREFIX:
        raise ValueError(f"size must lie between {ANCHOR_BYTES + 1} and {MAX_PREFIX}")
    documents = documents.select("doc_id", "text").where("doc_id is not null")
    schema = "anchor long, fragment long, doc_id long, start int, windows int"
    anchors = documents.mapInArrow(_anchors(size), schema)
    again = materialize(anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), "anchors-again")
    repeated = materialize(anchors.join(again, "anchor"), "repeated-anchors")
    place = F.struct("doc_id", "start")
    first = materialize(
        repeated.groupBy("anchor", "fragment").agg(F.min(place).alias("first"), F.first("windows").alias("windows"), F.count(F.lit(1)).alias("copies")),
        "first-fragments",
    )
    copied = first.where("copies > 1").select("anchor", "fragment", "first")
    passages = repeated.join(copied, ["anchor", "fragment"]).where(place > F.col("first")).select("doc_id", "start", "windows")

    groups = first.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("windows") + size - 1).alias("bytes"))
    groups = materialize(groups.where("n > 1").select("anchor", (F.col("bytes") > SHARD_BYTES).alias("large")), "differing-anchors")

    def texts_with_places(large: bool) -> DataFrame:
        wanted = first.join(groups.where(F.col("large") == large), "anchor").select("anchor", "first.*", "windows")
        return documents.join(wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("places")), "doc_id")

    fragments = texts_with_places(False).mapInArrow(
        lambda batches: _cut_fragments(batches, size), "anchor long, doc_id long, start int, data binary"
    )
    compared = (
        fragments.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(lambda batches: _compare_fragments(batches, size), "doc_id long, start int, windows int")
    )
    passages = passages.unionByName(compared)
    if groups.where("large").isEmpty():
        return passages
    windows = texts_with_places(True).mapInArrow(lambda batches: _hash_windows(batches, size), "head long, tail long, doc_id long, start int")
    return passages.unionByName(_later_windows(materialize(windows, "windows")))


def _whole_letters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Take a UTF-8 letter out only if all its bytes go."""
    first = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(first) or first[0]:
        return gone
    return np.repeat(np.minimum.reduceat(gone.astype(np.uint8), first) > 0, np.diff(np.r_[first, len(data)]))


def cut_repeats(documents: DataFrame, size: int = SIZE, letters: bool = False) -> DataFrame:
    """Take the earlier passages out of every text.

    `text` becomes the bytes that are left: binary, as a cut can fall inside a letter, or
    with `letters` a string of whole letters, of which none is cut in part. The counts
    n_bytes, n_removed and n_spans (runs taken out) are added. A null text counts as
    empty; rows without doc_id stay as they are. Columns so named are replaced.
    """
    passages = earlier_passages(documents, size).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("_runs"))
    documents = documents.drop("n_bytes", "n_removed", "n_spans", "_runs")
    kind = pa.string() if letters else pa.binary()
    added = [T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")]
    fields = [T.StructField("text", T.StringType() if letters else T.BinaryType()) if f.name == "text" else f for f in documents.schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            runs = batch["_runs"]
            for text, row in zip(batch["text"].cast(pa.binary()), runs):
                data = np.frombuffer(text.as_py() or b"", np.uint8)
                removed = 0, 0
                if row.is_valid:
                    start = row.values.field("start").to_numpy().astype(np.int64)
                    end = start + row.values.field("windows").to_numpy() + size - 1
                    edge = np.bincount(start, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
                    gone = np.cumsum(edge)[:-1] > 0
                    gone = _whole_letters(data, gone) if letters else gone
                    removed = int(gone.sum()), int((np.diff(np.r_[0, gone.astype(np.int8)]) == 1).sum())
                    texts.append(data[~gone].tobytes())
                else:
                    texts.append(data.tobytes())
                counts.append((len(data), *removed))
            out = {n: batch[n] for n in batch.schema.names if n != "_runs"} | {"text": pa.array(texts, pa.binary()).cast(kind)}
            out |= {f.name: pa.array(c, pa.int64()) for f, c in zip(added, zip(*counts) if counts else [[]] * 3)}
            yield pa.RecordBatch.from_arrays(list(out.values()), list(out))

    return documents.join(passages, "doc_id", "left").select(*documents.columns, "_runs").mapInArrow(run, T.StructType([*fields, *added]))


def repeats_by_document(documents: DataFrame) -> DataFrame:
    """What was taken out of each document, with a digest of what is left."""
    return cut_repeats(documents.select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256")
    )

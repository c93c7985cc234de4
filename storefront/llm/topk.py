"""Exact top-k search by inner product over an impact-ordered index.

Vectors are cut into blocks, and each block is indexed by impact: a posting (vector,
dimension, value) belongs to the segment of its quantised magnitude. Segments are
scored from the strongest down. What is left of a vector after each segment bounds
its final score, so scoring stops as soon as the bounds prove that few vectors can
still be among the best k; only those are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.session import materialize

BLOCK_ROWS = 16_384
QUERY_ROWS = 512
LEVELS = 8


class Segment(NamedTuple):
    """Postings of one impact level, and the largest magnitude left below it."""

    vector: np.ndarray
    dimension: np.ndarray
    value: np.ndarray
    below: float


def impact_segments(vectors: np.ndarray, levels: int = LEVELS) -> list[Segment]:
    """The non-zero values of a block in segments of falling quantised magnitude."""
    size = np.abs(vectors)
    top = float(size.max(initial=0))
    if top == 0:
        return []
    level = np.minimum((size * (levels / top)).astype(np.int64), levels - 1)
    segments = []
    for at in range(levels - 1, -1, -1):
        vector, dimension = np.nonzero((level == at) & (size > 0))
        below = float(size[level < at].max(initial=0))
        segments.append(Segment(vector, dimension, vectors[vector, dimension], below))
    return segments


def search_block(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, segments: list[Segment], k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, positions, scores) of each query's best k vectors of a block, ties to smaller ids.

    Integer values, so that scores are exact; a vector with the query's own id is no match.
    """
    scores = np.zeros((len(queries), len(vectors)))
    unseen = np.ones(vectors.shape)
    strength = np.abs(queries)
    possible = np.ones(scores.shape, bool)
    possible[query_ids[:, None] == ids[None, :]] = False
    count = min(k, len(vectors))
    for segment in segments:
        posted = np.zeros(vectors.shape)
        posted[segment.vector, segment.dimension] = segment.value
        unseen[segment.vector, segment.dimension] = 0
        scores += queries @ posted.T
        slack = (strength @ unseen.T) * segment.below
        least = np.where(possible, scores - slack, -np.inf)
        bar = np.partition(least, len(vectors) - count, axis=1)[:, len(vectors) - count]
        possible &= scores + slack >= bar[:, None]
        if possible.sum() <= 8 * count * len(queries):
            break
    whole, exact_queries = vectors.astype(np.int64), queries.astype(np.int64)
    for q in range(len(queries)):
        members = np.flatnonzero(possible[q])
        exact = whole[members] @ exact_queries[q]
        best = np.lexsort((ids[members], -exact))[:k]
        yield q, members[best], exact[best]


def exact_top_k(
    vectors: DataFrame, is_query: F.Column, k: int = 5, block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS
) -> DataFrame:
    """For each query row the k rows of largest inner product: query_id, rank, vec_id, score.

    vectors: vec_id long, vector array<long> with entries below 2 ** 26. Every row is a
    candidate for every query but those with its own id; ties go to the smaller vec_id.
    A shorter vector counts as zero beyond its end. Queries without any other row, and an
    empty table, give no rows. Each query block meets each candidate block once, in its
    own task, and a block passes on no more than k rows per query.
    """
    rows = materialize(vectors.select("vec_id", "vector"), "vectors")
    blocks = rows.count() // block_rows + 1
    query_blocks = rows.where(is_query).count() // query_rows + 1
    packed = F.struct("vec_id", "vector")
    block_of = lambda n: F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.lit(n)).cast("int")
    candidates = rows.groupBy(block_of(blocks).alias("block")).agg(F.collect_list(packed).alias("candidates"))
    asked = (
        rows.where(is_query)
        .groupBy(block_of(query_blocks).alias("query_block"))
        .agg(F.collect_list(packed).alias("queries"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    )
    pairs = asked.join(candidates.hint("merge"), "block").repartition(blocks * query_blocks, "block", "query_block")

    def matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        rows = column.values if isinstance(column, pa.ListArray) else column
        vector = rows.field("vector")
        sizes = vector.value_lengths().to_numpy(zero_copy_only=False)
        flat = vector.flatten().to_numpy(zero_copy_only=False)
        out = np.zeros((len(sizes), int(sizes.max(initial=0))))
        out[np.arange(out.shape[1])[None, :] < sizes[:, None]] = flat
        return rows.field("vec_id").to_numpy(zero_copy_only=False), out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, index = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch["block"][i].as_py()
                query_ids, queries = matrix(batch["queries"][i].values)
                if block != last:
                    ids, found = matrix(batch["candidates"][i].values)
                    last, index = block, impact_segments(found)
                width = max(queries.shape[1], found.shape[1])
                queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
                held = np.pad(found, ((0, 0), (0, width - found.shape[1])))
                out = [
                    (np.full(len(at), query_ids[q]), ids[at], score)
                    for q, at, score in search_block(queries, query_ids, held, ids, index, k)
                ]
                columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out)]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    best = pairs.mapInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and floor(scale * x) of every component; rows with null, NaN or infinite ones go."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    )


def nearest_embeddings(embeddings: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The k best matches of each row whose vec_id is divisible by `every`, among all others."""
    return exact_top_k(whole_vectors(embeddings), F.col("vec_id") % every == 0, k)

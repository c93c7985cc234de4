"""Dense, repeatable keys for new rows, computed without a single-partition sort.

A global ``row_number()`` moves every row into one task, and
``monotonically_increasing_id`` depends on how the data is split. Instead the
rows are cut into key ranges whose bounds come from approximate quantiles of
the key, each range is numbered by its own window, and the ranges are shifted
by the running total of the sizes of the ranges before them. That running total
is a window over one row per range, so it stays small however large the data
grows. Ranges are balanced because the bounds are quantiles, so no task holds
more than about n / buckets rows, and the numbering equals a global
``row_number`` over the same order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefront.session import materialize


def range_bounds(df: DataFrame, key: str, buckets: int) -> list[int]:
    """Approximate quantile cut points of an integer key, deduplicated and sorted."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.where(F.col(key).isNotNull()).approxQuantile(key, probs, 1.0 / (4 * buckets))
    return sorted({int(c) for c in cuts})


def range_index(key: Column, bounds: Sequence[int]) -> Column:
    """Number of bounds at or below key, as a balanced tree of comparisons."""

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key < F.lit(bounds[mid]), search(lo, mid)).otherwise(search(mid + 1, hi))

    return search(0, len(bounds))


# Up to this many cut points the range lookup is an inline tree of comparisons
# (code-generated); beyond it, Spark ML's Bucketizer does a binary search.
INLINE_BOUNDS = 64


def with_range(df: DataFrame, key: str, bounds: Sequence[int], out: str) -> DataFrame:
    """Add out = index of the key range (number of bounds at or below key)."""
    if len(bounds) <= INLINE_BOUNDS:
        return df.withColumn(out, range_index(F.col(key), bounds))
    from pyspark.ml.feature import Bucketizer

    splits = [float("-inf")] + sorted({float(b) for b in bounds}) + [float("inf")]
    staged = df.withColumn("_range_key", F.col(key).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_range_key", outputCol=out).transform(staged)
    return bucketed.withColumn(out, F.col(out).cast("int")).drop("_range_key")


def default_buckets(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def running_offsets(
    df: DataFrame,
    order_by: Sequence[str],
    out_col: str,
    weight: Column | None = None,
    start: Column | int = 0,
    bounds_from: DataFrame | None = None,
    buckets: int | None = None,
    bounds: Sequence[int] | None = None,
) -> DataFrame:
    """Add out_col = start + the sum of weight over all rows strictly before each row
    in ascending order_by (weight 1 when not given, which counts the rows before).

    order_by must be unique per row and its first column an integer key. The
    range bounds are taken from bounds_from (any frame with that column whose
    values spread like df's; df itself by default), which lets a caller use a
    cheap scan of a raw table instead of recomputing df; precomputed bounds can
    be passed instead, so several numberings share one quantile pass.
    """
    first = order_by[0]
    if bounds is None:
        n = buckets or default_buckets(df)
        source = (bounds_from if bounds_from is not None else df).select(first)
        bounds = range_bounds(source, first, n)
    start_col = start if isinstance(start, Column) else F.lit(start)
    weight_col = weight if weight is not None else F.lit(1)

    ranged = with_range(df, first, bounds, "_range").withColumn("_weight", weight_col.cast("bigint"))
    sizes = ranged.groupBy("_range").agg(F.sum("_weight").alias("_size"))
    earlier_ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_range", F.coalesce(F.sum("_size").over(earlier_ranges), F.lit(0)).alias("_offset")
    )
    earlier_rows = (
        Window.partitionBy("_range").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    )
    within = ranged.withColumn("_before", F.coalesce(F.sum("_weight").over(earlier_rows), F.lit(0)))
    return (
        within.join(F.broadcast(offsets), "_range")
        .withColumn(out_col, (start_col + F.col("_offset") + F.col("_before")).cast("bigint"))
        .drop("_range", "_offset", "_before", "_weight")
    )


def assign_dense_ids(
    df: DataFrame,
    order_by: Sequence[str],
    id_col: str,
    start: Column | int = 0,
    bounds_from: DataFrame | None = None,
    buckets: int | None = None,
    bounds: Sequence[int] | None = None,
) -> DataFrame:
    """Add id_col = start + rank (1, 2, ...) of each row in ascending order_by.

    Equal to ``start + row_number() OVER (ORDER BY order_by)`` without moving all
    rows into one task; order_by must be unique per row.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    return running_offsets(
        df,
        order_by,
        id_col,
        start=start_col + F.lit(1),
        bounds_from=bounds_from,
        buckets=buckets,
        bounds=bounds,
    )


def number_in_order(rows: DataFrame, order_by: Sequence[Column], to: str) -> DataFrame:
    """Add to = 1, 2, ... in the given order, which may be of any type and have many ties.

    The rows are sorted over all tasks and written; a row's number is its place in its part
    plus the rows of the parts before.
    """
    placed = materialize(rows.orderBy(*order_by).withColumn("_row", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("_part", F.shiftright("_row", 33))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    number = F.col("_offset") + F.col("_row") - F.shiftleft("_part", 33) + 1
    return placed.join(F.broadcast(offsets), "_part").select(*rows.columns, number.alias(to))


def max_key(df: DataFrame, key: str) -> Column:
    """Largest stored key, 0 for an empty table, as a scalar subquery column."""
    return df.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar()

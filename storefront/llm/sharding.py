"""Shuffle records into shards of equal row counts, in two passes.

Pass one scatters records uniformly into buckets small enough for a task's
memory, by a seeded hash. Pass two shuffles the order inside every bucket
(Fisher-Yates) and deals the rows out to the shards in turn. Both passes are
plain DataFrame operations: no record reaches the driver or Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.session import materialize, new_stage_folder

BUCKET_BYTES = 32 << 20


def text_size(text: str = "text") -> F.Column:
    """UTF-8 bytes of a text (null: none) plus 8 for its length field."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(8)).cast("long")


def scatter(records: DataFrame, seed: int, buckets: int) -> DataFrame:
    """Pass one: a uniform bucket for every row.

    The row's own number takes part in the hash, so that copies of a row, or of
    its key, spread over all buckets. `records` must be read in the same order
    when a task is repeated, as a table scan is.
    """
    draw = F.xxhash64(F.monotonically_increasing_id(), F.lit(seed))
    return records.withColumns({"_draw": draw, "_bucket": F.pmod(draw, F.lit(buckets)).cast("int")})


def shuffle_into_shards(
    records: DataFrame, shards: int, seed: int = 17, text: str = "text", bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Every input row once, with `shard` (0 .. shards - 1) and `slot` (gapless from 0).

    Shard sizes differ by one row at most. Repeated rows stay repeated, null and
    empty texts are records of size 8, and an empty table gives no rows. Input
    columns named shard or slot are replaced.
    """
    total = records.agg(F.sum(text_size(text))).first()[0] or 0
    buckets = int(total // bucket_bytes) + 1
    scattered = scatter(records.drop("shard", "slot"), seed, buckets)
    sizes = materialize(scattered.groupBy("_bucket").agg(F.count(F.lit(1)).cast("int").alias("_rows")), "bucket-sizes")
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    order = materialize(
        offsets.withColumn("_order", F.shuffle(F.sequence(F.lit(0), F.col("_rows") - 1), seed)).drop("_rows"),
        "bucket-orders",
    )
    numbered = scattered.withColumn(
        "_row", F.expr("row_number() over (partition by _bucket order by _draw)")
    ).join(order, "_bucket")
    position = F.col("_offset") + F.element_at("_order", F.col("_row"))
    return numbered.withColumns(
        {"shard": F.pmod(position, F.lit(shards)).cast("int"), "slot": F.floor(position / F.lit(shards)).cast("long")}
    ).drop("_draw", "_bucket", "_row", "_offset", "_order")


def write_shards(records: DataFrame, path: str) -> None:
    """One folder per shard (shard=N); `slot` tells the order inside it."""
    records.write.partitionBy("shard").parquet(path)


def shard_documents(documents: DataFrame, shards: int = 24, seed: int = 17) -> DataFrame:
    """Write the documents as shuffled shards and report where each record went."""
    spark = documents.sparkSession
    path = new_stage_folder(spark, "shards")
    write_shards(shuffle_into_shards(documents, shards, seed), path)
    return spark.read.parquet(path).select(
        "doc_id",
        text_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

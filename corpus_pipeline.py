"""Prepare a document corpus for training, one stage after another.

Each stage reads what the stage before it kept, as a written table with the columns of
documents: doc_id, text and any others, which are carried along. Null and empty texts are
documents like others. Rows of equal doc_id go or stay together, except that the
repeated-passage stage keeps every row. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.llm import bpe, decontamination, near_duplicates, quality, repeats
from storefront.llm.jobs import table, tokenizer_path
from storefront.session import materialize, new_stage_folder, stages_removed_after

GOOD_QUALITY = 0.5
BATCH_ROWS = 1_000
BATCH_BYTES = 8 << 20


def _bound_batches(spark: SparkSession) -> None:
    """Send texts to Python in small batches; Spark's defaults of 10,000 rows and 64 MB suit
    narrow rows, while a few very long texts would fill a batch of any number of rows.

    This holds for the session from here on, as Spark reads it when a stage runs.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def _without(docs: DataFrame, refused: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among the refused ones; rows without doc_id stay.

    The refused ids are written first, so Spark knows their size when it plans the join, and
    need not shuffle the texts while the ids are few.
    """
    refused = materialize(refused.select("doc_id").distinct(), "refused")
    return docs.join(refused, "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject. Only ids and texts are scored."""
    _bound_batches(spark)
    model = quality.fit_quality(docs, table(spark, sf_dir, "labels"))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return _without(docs, scored.where(F.col("score") < GOOD_QUALITY))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document of smallest doc_id."""
    _bound_batches(spark)
    groups = near_duplicates.group_near_duplicates(docs)
    return _without(docs, groups.where("doc_id <> class_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds already; n_chars, if there, follows."""
    _bound_batches(spark)
    cut = repeats.cut_repeats(docs, letters=True)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    _bound_batches(spark)
    return _without(docs, decontamination.find_leaks(docs, table(spark, sf_dir, "benchmark")))


def add_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its token ids (packed 32-bit integers) and the text they decode to."""
    _bound_batches(spark)
    return bpe.encode_and_decode(docs, tokenizer_path())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("MinHash near-duplicates", keep_one_of_near_copies),
    ("suffix-array repeats", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-pair encoding", add_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table. What a stage wrote on its way goes when it is done."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        kept = new_stage_folder(spark, name.replace(" ", "-"))
        with stages_removed_after(spark):
            stage(spark, docs, sf_dir).write.parquet(kept)
        docs = spark.read.parquet(kept)
    return STAGES[-1][1](spark, docs, sf_dir)

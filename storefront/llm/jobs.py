"""Jobs over the training-data tables: one function of (spark, tables_dir) each.

The tables are documents (doc_id, text, ...), labels (doc_id, quality), embeddings
(vec_id, embedding), pages (page_id, url, html), conversations (conv_id, turn, role,
text) and benchmark (item_id, text). Every job covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storefront.llm import bpe, decontamination, language, near_duplicates, quality, repeats, sharding, token_files, topk, warc

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER) -> str:
    """The tokenizer file in a folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the place of each."""
    return decontamination.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors of largest inner product for every fiftieth embedding."""
    return topk.nearest_embeddings(table(spark, tables_dir, "embeddings"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score from 0 to 1 for every document."""
    return quality.rate_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that stand earlier already."""
    return repeats.repeats_by_document(table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return bpe.token_digests(table(spark, tables_dir, "documents"), tokenizer_path())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    return language.identify_languages(table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents shuffled into 24 shards of equal row counts."""
    return sharding.shard_documents(table(spark, tables_dir, "documents"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written as WARC archives, read back and assembled by capture."""
    return warc.archive_pages(table(spark, tables_dir, "pages"))


def near_duplicates_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates.group_near_duplicates(table(spark, tables_dir, "documents"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token ids in ORC files, with each document's place in the whole sequence."""
    return token_files.store_tokens(table(spark, tables_dir, "documents"), tokenizer_path(name=BYTE_TOKENIZER))

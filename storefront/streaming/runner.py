"""Shared plumbing for the Structured Streaming jobs.

Each stream reads one of the raw log tables as files arrive in a folder (file
order is arrival order), keeps its progress in a checkpoint folder, and commits
each micro-batch through an idempotent store keyed by the micro-batch id. After
a stop, Spark replays the last uncommitted micro-batch with the same id; the
store skips it if it had already been committed, so nothing is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from storefront.session import checkpoint_root, new_run_folder

__all__ = ["checkpoint_root", "new_run_folder", "read_table_stream", "run_until_caught_up"]


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of one table as they arrive in folder.

    '<table>.parquet' and '<table>-*.parquet' belong to the table, each as a file
    or as a folder of part files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{table}{{,-*}}.parquet")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an availableNow query and surface its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error

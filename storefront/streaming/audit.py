"""Token-use audit over the auth log as it arrives.

Every log row is classified on its own against a fixed account table, so the
stream needs no state beyond de-duplication of redelivered log ids (no
watermark: late rows are classified like any other). Results go to a Parquet
sink whose commit log, together with the checkpoint, writes each row exactly
once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefront import schemas
from storefront.operators.accounts import classify_access
from storefront.streaming.runner import read_table_stream, run_until_caught_up


def start_access_audit_stream(
    spark: SparkSession,
    log_folder: str,
    account: DataFrame,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    entries = read_table_stream(
        spark, log_folder, "auth_log", schemas.AUTH_LOG, max_files_per_trigger
    ).dropDuplicates(["log_id"])
    audited = classify_access(entries, account)
    writer = (
        audited.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def access_audit_stream(
    spark: SparkSession,
    log_folder: str,
    account: DataFrame,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Audit everything that has arrived, then return the audit table."""
    run_until_caught_up(
        start_access_audit_stream(spark, log_folder, account, out_path, checkpoint, max_files_per_trigger)
    )
    schema = classify_access(spark.createDataFrame([], schemas.AUTH_LOG), account).schema
    return spark.read.schema(schema).parquet(out_path)

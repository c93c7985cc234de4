"""Sign-up registration as requests arrive.

Redelivered request ids are dropped by the stream's de-duplication state; each
micro-batch is judged with the earlier sign-ups that share its addresses (see
the account store) and committed as one batch keyed by the micro-batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefront import schemas
from storefront.sinks.accounts import AccountStore
from storefront.sources.tables import ShopTables
from storefront.streaming.runner import read_table_stream, run_until_caught_up


def start_signup_stream(
    spark: SparkSession,
    signup_folder: str,
    tables_dir: str,
    accounts_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    store = AccountStore(spark, accounts_root, ShopTables(spark, tables_dir).account)

    def commit(batch: DataFrame, batch_id: int) -> None:
        store.commit_signups(batch, batch_id)

    rows = read_table_stream(
        spark, signup_folder, "signup", schemas.SIGNUP, max_files_per_trigger
    ).dropDuplicates(["request_id"])
    writer = rows.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def signup_stream(
    spark: SparkSession,
    signup_folder: str,
    tables_dir: str,
    accounts_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Register everything that has arrived, then return the outcome per request."""
    run_until_caught_up(
        start_signup_stream(spark, signup_folder, tables_dir, accounts_root, checkpoint, max_files_per_trigger)
    )
    return AccountStore(spark, accounts_root, ShopTables(spark, tables_dir).account).results()

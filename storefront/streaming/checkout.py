"""Strict checkout over purchase requests as they arrive.

Redelivered request ids are dropped by the stream's own de-duplication state
(kept in the checkpoint, no watermark: a late request is still billed), and the
ledger store skips requests it already holds. Each micro-batch reads the
current shopper and track tables, invoices its requests at today's prices, and
commits invoices, lines and rejects as one batch keyed by the micro-batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefront import schemas
from storefront.plans.checkout import STRICT
from storefront.sinks.ledger import LedgerStore
from storefront.sources.tables import ShopTables
from storefront.streaming.runner import read_table_stream, run_until_caught_up


def start_checkout_stream(
    spark: SparkSession,
    requests_folder: str,
    tables_dir: str,
    ledger_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    mode: str = STRICT,
):
    """Start the stream; returns the StreamingQuery."""
    base = ShopTables(spark, tables_dir)
    store = LedgerStore(spark, ledger_root, base.invoice, base.invoice_line)

    def commit(batch: DataFrame, batch_id: int) -> None:
        current = ShopTables(spark, tables_dir)
        store.commit_checkout(batch, current.shopper, current.track, batch_id, mode)

    requests = read_table_stream(
        spark, requests_folder, "purchase_request", schemas.PURCHASE_REQUEST, max_files_per_trigger
    ).dropDuplicates(["request_id"])
    writer = requests.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def checkout_stream(
    spark: SparkSession,
    requests_folder: str,
    tables_dir: str,
    ledger_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process everything that has arrived, then return the outcome per request."""
    run_until_caught_up(
        start_checkout_stream(
            spark, requests_folder, tables_dir, ledger_root, checkpoint, max_files_per_trigger
        )
    )
    base = ShopTables(spark, tables_dir)
    return LedgerStore(spark, ledger_root, base.invoice, base.invoice_line).results()

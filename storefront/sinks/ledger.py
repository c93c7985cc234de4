"""The invoice ledger as an atomic, idempotent batch store.

One record per request of a checkout batch: its outcome (invoiced or rejected
with a reason) and, for invoices, the lines nested inside. Writing the batch is
therefore one commit: an invoice never appears without its lines, and rejects
land with the same batch. ``invoice`` and ``invoice_line`` are views over the
stored snapshot plus every committed batch, and new keys continue from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront import schemas
from storefront.plans.checkout import STRICT, run_checkout
from storefront.sinks.batches import BatchStore

LINE = T.StructType(
    [
        T.StructField("invoice_line_id", T.LongType()),
        T.StructField("track_id", T.LongType()),
        T.StructField("unit_price", schemas.MONEY),
        T.StructField("quantity", T.IntegerType()),
    ]
)

RECORD = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("invoice_id", T.LongType()),
        T.StructField("total", schemas.MONEY),
        T.StructField("line_count", T.IntegerType()),
        T.StructField("invoice_date", schemas.TIME),
        T.StructField("lines", T.ArrayType(LINE)),
    ]
)


class LedgerStore:
    """Stored invoice snapshot plus committed checkout batches."""

    def __init__(self, spark: SparkSession, root: str, invoice: DataFrame, invoice_line: DataFrame):
        self.batches = BatchStore(spark, root)
        self.stored_invoice = invoice
        self.stored_line = invoice_line

    def records(self) -> DataFrame:
        return self.batches.read(RECORD)

    def invoices(self) -> DataFrame:
        """Stored invoices (request_id null) and every committed new invoice."""
        stored = self.stored_invoice.select(
            *schemas.INVOICE.fieldNames(), F.lit(None).cast("bigint").alias("request_id")
        )
        new = self.records().where(F.col("status") == "invoiced").select(
            *schemas.INVOICE.fieldNames(), "request_id"
        )
        return stored.unionByName(new)

    def invoice_lines(self) -> DataFrame:
        new = self.records().select("invoice_id", F.explode("lines").alias("l")).select(
            F.col("l.invoice_line_id").alias("invoice_line_id"),
            "invoice_id",
            F.col("l.track_id").alias("track_id"),
            F.col("l.unit_price").alias("unit_price"),
            F.col("l.quantity").alias("quantity"),
        )
        return self.stored_line.select(*schemas.INVOICE_LINE.fieldNames()).unionByName(new)

    def results(self) -> DataFrame:
        """Outcome per request over all committed batches."""
        return self.records().select(*[c for c in RECORD.fieldNames() if c != "lines"])

    def rejects(self) -> DataFrame:
        return self.records().where(F.col("status") == "rejected").select(
            "request_id", "customer_id", "reason", "invoice_date", "batch_id"
        )

    def commit_checkout(
        self,
        purchase_request: DataFrame,
        shopper: DataFrame,
        track: DataFrame,
        batch_id: int,
        mode: str = STRICT,
    ) -> bool:
        """Invoice the batch's requests not billed before and commit them as one batch.

        Returns False when this batch id was already committed (nothing is done).
        Requests already present in an earlier batch are skipped, so delivering
        a request again never bills it twice. Prices are read as they are now.
        """
        if self.batches.is_committed(batch_id):
            return False
        seen = self.records().select("request_id")
        fresh = purchase_request.join(seen, "request_id", "left_anti")
        batch = run_checkout(fresh, shopper, track, self.invoices(), self.invoice_lines(), mode)
        return self.batches.commit(batch.records, batch_id)

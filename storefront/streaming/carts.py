"""Cart contents kept current from the click log as it arrives.

A late click (older ts) can change every later cart of its session, since carts
are numbered by the checkouts before them. Each micro-batch therefore
appends its new events to an event store and recomputes the carts of the
sessions it touched from their stored events, with the same chunked running
counts as the batch job (so a session with a huge share of all clicks is still
spread over many tasks). The recomputed carts of those sessions supersede
their earlier ones. Both stores commit per micro-batch id, so a replayed
micro-batch changes nothing; redelivered event ids are dropped by the
stream's de-duplication state and by the event store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront import schemas
from storefront.operators.carts import cart_contents
from storefront.sinks.batches import BatchStore
from storefront.streaming.runner import read_table_stream, run_until_caught_up

CART_ROW = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("cart_no", T.IntegerType()),
        T.StructField("track_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
    ]
)


class CartStore:
    """Stored click events and the current cart contents of every session."""

    def __init__(self, spark: SparkSession, root: str):
        self.events = BatchStore(spark, f"{root.rstrip('/')}/events")
        self.carts = BatchStore(spark, f"{root.rstrip('/')}/carts")

    def stored_events(self) -> DataFrame:
        return self.events.read(schemas.SHOP_EVENT).drop("batch_id")

    def contents(self) -> DataFrame:
        """Cart rows of each session from the latest batch that recomputed it."""
        rows = self.carts.read(CART_ROW)
        latest = rows.groupBy("session_id").agg(F.max("batch_id").alias("batch_id"))
        return (
            rows.join(latest, ["session_id", "batch_id"], "left_semi")
            .where(F.col("track_id").isNotNull())
            .select(*CART_ROW.fieldNames())
        )

    def commit_events(self, batch: DataFrame, batch_id: int) -> None:
        if self.carts.is_committed(batch_id):
            return
        if not self.events.is_committed(batch_id):
            known = self.stored_events().select("event_id")
            self.events.commit(batch.join(known, "event_id", "left_anti"), batch_id)
        touched = batch.select("session_id").distinct()
        history = self.stored_events().join(touched, "session_id", "left_semi")
        # One marker row per touched session, so a session whose carts became
        # empty still supersedes its earlier rows.
        markers = touched.select(
            "session_id",
            F.lit(None).cast("int").alias("cart_no"),
            F.lit(None).cast("bigint").alias("track_id"),
            F.lit(None).cast("int").alias("position"),
        )
        self.carts.commit(cart_contents(history).unionByName(markers), batch_id)


def start_cart_stream(
    spark: SparkSession,
    events_folder: str,
    store_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    store = CartStore(spark, store_root)
    events = read_table_stream(
        spark, events_folder, "shop_event", schemas.SHOP_EVENT, max_files_per_trigger
    ).dropDuplicates(["event_id"])
    writer = events.writeStream.foreachBatch(store.commit_events).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def cart_stream(
    spark: SparkSession,
    events_folder: str,
    store_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every click that has arrived, then return the current cart contents."""
    run_until_caught_up(start_cart_stream(spark, events_folder, store_root, checkpoint, max_files_per_trigger))
    return CartStore(spark, store_root).contents()

"""The account table as an atomic, idempotent batch store of judged sign-ups.

Each committed batch holds one record per sign-up it judged: the outcome, the
account fields for created ones, and the raw sign-up for later re-judging. The
latest record of a request is its current outcome; ``accounts()`` is the
stored snapshot plus every current 'created' record.

First-wins among sign-ups for one address is decided over the whole job, so a
late sign-up (an earlier requested_at arriving in a later batch) can win an
address another batch already gave out. When a batch brings new sign-ups,
every earlier sign-up for the same normalised addresses is judged again with
them, and records whose outcome changed are written with the batch. Only those
addresses are re-read, never the whole history. A user_id once given is kept
while its sign-up stays created; new ones continue above every id seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront import schemas
from storefront.functions.email import email_normalized
from storefront.functions.ids import assign_dense_ids, max_key
from storefront.operators.accounts import signups
from storefront.plans.registration import BOTH, judge_reasons, of_route
from storefront.session import materialize
from storefront.sinks.batches import BatchStore

RECORD = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("password_hash", T.StringType()),
        T.StructField("created_at", schemas.TIME),
        T.StructField("signup", schemas.SIGNUP),
    ]
)

OUTCOME_COLUMNS = ["request_id", "status", "reason", "email", "role", "user_id"]


class AccountStore:
    """Stored account snapshot plus committed sign-up batches."""

    def __init__(self, spark: SparkSession, root: str, account: DataFrame):
        self.batches = BatchStore(spark, root)
        self.stored = account

    def latest(self) -> DataFrame:
        """The current record of every judged request (its latest batch)."""
        records = self.batches.read(RECORD)
        newest = records.groupBy("request_id").agg(
            F.max_by(F.struct(*RECORD.fieldNames(), "batch_id"), "batch_id").alias("r")
        )
        return newest.select("r.*")

    def results(self) -> DataFrame:
        return self.latest().select(*OUTCOME_COLUMNS)

    def accounts(self) -> DataFrame:
        """Stored accounts (request_id null) plus every sign-up currently created."""
        stored = self.stored.select(
            *schemas.ACCOUNT.fieldNames(), F.lit(None).cast("bigint").alias("request_id")
        )
        new = self.latest().where(F.col("status") == "created").select(
            "user_id", "email", "password_hash", "role", "created_at", "request_id"
        )
        return stored.unionByName(new)

    def commit_signups(self, signup: DataFrame, batch_id: int, route: str = BOTH) -> bool:
        """Judge a batch of sign-ups (of one route, if named) with the earlier ones sharing their
        addresses and commit the new and changed outcomes as one batch. False if already committed."""
        if self.batches.is_committed(batch_id):
            return False
        latest = self.latest()
        signup = of_route(signup, route)
        fresh = signups(signup).join(latest.select("request_id"), "request_id", "left_anti")
        touched = (
            fresh.select(email_normalized(F.col("email")).alias("_norm"))
            .where(F.col("_norm").isNotNull())
            .distinct()
        )
        related = latest.join(touched, latest["email"] == touched["_norm"], "left_semi")
        rows = fresh.select(*schemas.SIGNUP.fieldNames()).unionByName(related.select("signup.*"))
        judged = materialize(judge_reasons(rows, self.stored, BOTH), "signup-batch")

        before = related.select(
            "request_id",
            F.col("status").alias("_was_status"),
            F.col("reason").alias("_was_reason"),
            F.col("user_id").alias("_was_user"),
        )
        judged = judged.join(before, "request_id", "left")
        kept = judged.where(F.col("reason").isNull() & F.col("_was_user").isNotNull()).withColumn(
            "user_id", F.col("_was_user")
        )
        every_id = self.stored.select("user_id").unionByName(
            self.batches.read(RECORD).select("user_id")
        )
        numbered = assign_dense_ids(
            judged.where(F.col("reason").isNull() & F.col("_was_user").isNull()),
            ["request_id"],
            "user_id",
            start=max_key(every_id, "user_id"),
            bounds_from=signup,
        )
        rejected = judged.where(F.col("reason").isNotNull()).withColumn(
            "user_id", F.lit(None).cast("bigint")
        )
        outcome = kept.unionByName(numbered).unionByName(rejected)
        status = F.when(F.col("reason").isNull(), "created").otherwise("rejected")
        changed = (
            F.col("_was_status").isNull()
            | ~F.col("_was_status").eqNullSafe(status)
            | ~F.col("_was_reason").eqNullSafe(F.col("reason"))
            | ~F.col("_was_user").eqNullSafe(F.col("user_id"))
        )
        records = outcome.where(changed).select(
            "request_id",
            status.alias("status"),
            "reason",
            F.col("_norm").alias("email"),
            F.when(F.col("_admin_route") | F.col("reason").isNull(), F.col("_role")).alias("role"),
            "user_id",
            F.when(F.col("reason").isNull(), F.col("password_hash")).alias("password_hash"),
            F.when(F.col("reason").isNull(), F.col("requested_at")).alias("created_at"),
            F.struct(*schemas.SIGNUP.fieldNames()).alias("signup"),
        )
        return self.batches.commit(records, batch_id)

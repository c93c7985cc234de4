"""Typing and validation of raw purchase requests.

Requests arrive as JSON bodies ``{"customer_id": ..., "track_ids": [...]}``.
The checkout accepts integers written as numbers or as numeric text ("7",
7.0), so bodies are parsed with string fields and cast afterwards; anything
that does not fit is reported as malformed rather than silently nulled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront.functions.rows import distinct_by_key

# Body as parsed before casting: every scalar kept as text.
RAW_BODY = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("track_ids", T.ArrayType(T.StringType())),
        T.StructField("_unreadable", T.StringType()),
    ]
)

MISSING_CUSTOMER = "missing_customer"
MISSING_TRACKS = "missing_tracks"
NULL_TRACK_ID = "null_track_id"


def _lax_long(text: Column) -> Column:
    """Text to bigint, accepting '7' and '7.0' but not '7.5' or 'x' (those give null)."""
    trimmed = F.regexp_replace(F.trim(text), r"\.0*$", "")
    return trimmed.try_cast("bigint")


def parse_purchase_bodies(bodies: DataFrame, body_col: str = "body") -> DataFrame:
    """Parse JSON request bodies into customer_id and track_ids.

    Returns the input columns plus customer_id, track_ids and parse_error (true
    when a present field could not be read as an integer, including an element
    of track_ids; a missing field is left to validation).
    """
    parsed = bodies.withColumn(
        "_b",
        F.from_json(F.col(body_col), RAW_BODY, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_unreadable"}),
    )
    raw_ids = F.col("_b.track_ids")
    ids = F.transform(raw_ids, _lax_long)
    bad_customer = F.col("_b.customer_id").isNotNull() & _lax_long(F.col("_b.customer_id")).isNull()
    bad_item = F.exists(
        F.arrays_zip(raw_ids.alias("raw"), ids.alias("val")),
        lambda p: p["raw"].isNotNull() & p["val"].isNull(),
    )
    return parsed.select(
        *[c for c in bodies.columns],
        _lax_long(F.col("_b.customer_id")).alias("customer_id"),
        ids.alias("track_ids"),
        (
            F.col("_b").isNull()
            | F.col("_b._unreadable").isNotNull()
            | bad_customer
            | F.coalesce(bad_item, F.lit(False))
        ).alias("parse_error"),
    )


def problem_of_request() -> Column:
    """First problem of a typed request, or null: missing customer, missing list,
    a null element. An empty list is valid here."""
    return (
        F.when(F.col("customer_id").isNull(), MISSING_CUSTOMER)
        .when(F.col("track_ids").isNull(), MISSING_TRACKS)
        .when(F.exists("track_ids", lambda x: x.isNull()), NULL_TRACK_ID)
    )


def purchase_request_validate(purchase_request: DataFrame) -> DataFrame:
    """Each distinct request: valid, its first problem and its basket size."""
    reqs = distinct_by_key(purchase_request, "request_id")
    problem = problem_of_request()
    return reqs.select(
        "request_id",
        problem.isNull().alias("valid"),
        problem.alias("problem"),
        F.when(F.col("track_ids").isNotNull(), F.size("track_ids")).cast("int").alias("basket_size"),
    )


def split_requests(purchase_request: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid requests, quarantined requests with their problem)."""
    reqs = distinct_by_key(purchase_request, "request_id").withColumn("problem", problem_of_request())
    valid = reqs.where(F.col("problem").isNull()).drop("problem")
    quarantined = reqs.where(F.col("problem").isNotNull())
    return valid, quarantined


def write_split_requests(purchase_request: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Store valid requests and quarantined ones apart, each as Parquet."""
    valid, quarantined = split_requests(purchase_request)
    valid.write.mode("overwrite").parquet(valid_path)
    quarantined.write.mode("overwrite").parquet(quarantine_path)


# Expected-result SQL (DuckDB) over views named like the tables.
PURCHASE_REQUEST_VALIDATE_SQL = """
WITH r AS (SELECT DISTINCT * FROM purchase_request),
p AS (SELECT request_id, track_ids,
        CASE WHEN customer_id IS NULL THEN 'missing_customer'
             WHEN track_ids IS NULL THEN 'missing_tracks'
             WHEN len(list_filter(track_ids, lambda x: x IS NULL)) > 0 THEN 'null_track_id' END AS problem
      FROM r)
SELECT request_id, problem IS NULL AS valid, problem, CAST(len(track_ids) AS INTEGER) AS basket_size FROM p
"""

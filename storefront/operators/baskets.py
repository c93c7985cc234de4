"""Basket pricing: purchase requests exploded into priced lines and folded into totals.

A basket is one request body, so its items leave a single input row; the joins
to the track table are equi-joins on track_id. A few best-selling tracks hold a
large share of all basket items, which makes the track_id join skewed: Spark
broadcasts the track table when its measured size allows, and otherwise the
adaptive skew-join split divides the hot partitions. Totals are exact decimal
sums; a missing price is never read as zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.functions.rows import distinct_by_key
from storefront.operators.catalog import full_name


def requests(purchase_request: DataFrame) -> DataFrame:
    """One row per request_id; redelivered rows are identical copies."""
    return distinct_by_key(purchase_request, "request_id")


def _prices(track: DataFrame) -> DataFrame:
    return track.select("track_id", "unit_price")


def priced_set(reqs: DataFrame, track: DataFrame) -> DataFrame:
    """One line per distinct known track of each basket, at today's price, quantity 1."""
    ids = F.array_distinct(F.filter("track_ids", lambda x: x.isNotNull()))
    items = reqs.where(F.col("track_ids").isNotNull()).select(
        "request_id", F.explode(ids).alias("track_id")
    )
    return items.join(_prices(track), "track_id").select(
        "request_id", "track_id", "unit_price", F.lit(1).alias("quantity")
    )


def priced_bag(reqs: DataFrame, track: DataFrame) -> DataFrame:
    """One line per occurrence of a known track, with its 0-based position in the basket."""
    items = reqs.where(F.col("track_ids").isNotNull()).select(
        "request_id", F.posexplode("track_ids").alias("position", "track_id")
    )
    return items.where(F.col("track_id").isNotNull()).join(_prices(track), "track_id").select(
        "request_id",
        F.col("position").cast("int").alias("position"),
        "track_id",
        "unit_price",
        F.lit(1).alias("quantity"),
    )


def fold_lines(lines: DataFrame, *also: Column) -> DataFrame:
    """Per request: line count, null-price flag, further aggregates if given, and the exact
    total (null when any price is null)."""
    folded = lines.groupBy("request_id").agg(
        F.sum("unit_price").cast("decimal(20,2)").alias("_sum"),
        F.count(F.lit(1)).alias("line_count"),
        (F.count("unit_price") < F.count(F.lit(1))).alias("has_null_price"),
        *also,
    )
    return folded.withColumn("total", F.when(~F.col("has_null_price"), F.col("_sum"))).drop("_sum")


def basket_priced_set(purchase_request: DataFrame, track: DataFrame) -> DataFrame:
    return priced_set(requests(purchase_request), track)


def basket_priced_bag(purchase_request: DataFrame, track: DataFrame) -> DataFrame:
    return priced_bag(requests(purchase_request), track)


def basket_total(purchase_request: DataFrame, track: DataFrame) -> DataFrame:
    """Exact total of each basket's distinct known tracks; baskets without any are absent."""
    return fold_lines(basket_priced_set(purchase_request, track)).select(
        "request_id", "total", "line_count"
    )


def basket_total_lenient(purchase_request: DataFrame, track: DataFrame) -> DataFrame:
    """Exact total counting every occurrence; 0.00 and 0 lines for baskets with none."""
    reqs = requests(purchase_request).where(F.col("track_ids").isNotNull()).select("request_id")
    folded = fold_lines(priced_bag(requests(purchase_request), track))
    return reqs.join(folded, "request_id", "left").select(
        "request_id",
        F.when(F.col("line_count").isNull(), F.lit(0).cast("decimal(20,2)"))
        .otherwise(F.col("total"))
        .alias("total"),
        F.coalesce(F.col("line_count"), F.lit(0)).alias("line_count"),
    )


def track_names_by_id(lines: DataFrame, track: DataFrame) -> DataFrame:
    """Per request, the names of its lines' tracks in ascending track_id order.

    Equal names are all kept and a null name stays a null element.
    """
    named = lines.join(track.select("track_id", "name"), "track_id")
    ordered = F.array_sort(F.collect_list(F.struct("track_id", "name")))
    return named.groupBy("request_id").agg(
        F.transform(ordered, lambda s: s["name"]).alias("names")
    )


def receipt_tracks(purchase_request: DataFrame, track: DataFrame) -> DataFrame:
    return track_names_by_id(basket_priced_set(purchase_request, track), track)


def requests_by_customer(purchase_request: DataFrame, shopper: DataFrame) -> DataFrame:
    """Each request with whether its customer exists (a left join with a match flag)."""
    known = shopper.select("customer_id", F.lit(True).alias("_known"))
    return requests(purchase_request).join(known, "customer_id", "left").select(
        "request_id", "customer_id", F.coalesce("_known", F.lit(False)).alias("customer_known")
    )


def checkout_guard(purchase_request: DataFrame) -> DataFrame:
    """The page's guard: a customer is chosen and the basket has at least one element."""
    passes = (
        F.col("customer_id").isNotNull()
        & F.col("track_ids").isNotNull()
        & (F.size("track_ids") > 0)
    )
    return requests(purchase_request).select("request_id", F.coalesce(passes, F.lit(False)).alias("passes"))


def customer_names(shopper: DataFrame) -> DataFrame:
    """customer_id with the receipt's 'first last' name; a null part is left out."""
    return shopper.select("customer_id", full_name().alias("customer"))


# Expected-result SQL (DuckDB) over views named like the tables.
REQUESTS_SQL = "SELECT DISTINCT * FROM purchase_request"

BASKET_PRICED_SET_SQL = """
WITH r AS (SELECT DISTINCT * FROM purchase_request WHERE track_ids IS NOT NULL),
i AS (SELECT DISTINCT request_id, unnest(track_ids) AS track_id FROM r)
SELECT i.request_id, i.track_id, t.unit_price, CAST(1 AS INTEGER) AS quantity
FROM i JOIN track t ON t.track_id = i.track_id
"""

BASKET_PRICED_BAG_SQL = """
WITH r AS (SELECT DISTINCT * FROM purchase_request WHERE track_ids IS NOT NULL),
i AS (SELECT request_id, CAST(generate_subscripts(track_ids, 1) - 1 AS INTEGER) AS position,
             unnest(track_ids) AS track_id FROM r)
SELECT i.request_id, i.position, i.track_id, t.unit_price, CAST(1 AS INTEGER) AS quantity
FROM i JOIN track t ON t.track_id = i.track_id
"""

BASKET_TOTAL_SQL = (
    "WITH l AS ("
    + BASKET_PRICED_SET_SQL
    + """)
SELECT request_id,
       CASE WHEN count(unit_price) = count(*) THEN CAST(sum(unit_price) AS DECIMAL(20,2)) END AS total,
       count(*) AS line_count
FROM l GROUP BY request_id
"""
)

BASKET_TOTAL_LENIENT_SQL = (
    "WITH l AS ("
    + BASKET_PRICED_BAG_SQL
    + """),
r AS (SELECT DISTINCT request_id FROM purchase_request WHERE track_ids IS NOT NULL),
f AS (SELECT request_id, count(*) AS n, count(unit_price) AS np, sum(unit_price) AS s
      FROM l GROUP BY request_id)
SELECT r.request_id,
       CAST(CASE WHEN f.n IS NULL THEN 0 WHEN f.np = f.n THEN f.s END AS DECIMAL(20,2)) AS total,
       coalesce(f.n, 0) AS line_count
FROM r LEFT JOIN f ON f.request_id = r.request_id
"""
)

REQUESTS_BY_CUSTOMER_SQL = """
WITH r AS (SELECT DISTINCT request_id, customer_id FROM purchase_request)
SELECT r.request_id, r.customer_id,
       r.customer_id IS NOT NULL AND r.customer_id IN (SELECT customer_id FROM shopper) AS customer_known
FROM r
"""

CHECKOUT_GUARD_SQL = """
WITH r AS (SELECT DISTINCT * FROM purchase_request)
SELECT request_id,
       coalesce(customer_id IS NOT NULL AND track_ids IS NOT NULL AND len(track_ids) > 0, false) AS passes
FROM r
"""

RECEIPT_TRACKS_SQL = (
    "WITH l AS ("
    + BASKET_PRICED_SET_SQL
    + """)
SELECT l.request_id, list(t.name ORDER BY t.track_id) AS names
FROM l JOIN track t USING (track_id) GROUP BY l.request_id
"""
)

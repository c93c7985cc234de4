"""Tracks bought together, recommendations drawn from them, and their test on past sales.

Counting how often two tracks share an invoice takes every pair of an invoice's tracks. An
invoice's tracks are dealt to blocks of bounded size and pairs are made block by block, so
a very large invoice is spread over many tasks.

A few columns of numbers are short when written but long once paired, counted and sorted, so
pairs and scores are dealt to tasks by their number of rows: a task's memory stays the same
however many invoices there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefront.functions.ids import number_in_order
from storefront.session import materialize

TOP = 10
BLOCK = 256

# Rows that one task counts or adds up.
TASK_ROWS = 300_000

TOGETHER = "together"
BEST_SELLERS = "best_sellers"


def tracks_by_invoice(invoice: DataFrame, invoice_line: DataFrame, track: DataFrame) -> DataFrame:
    """(invoice_id, track_id) once each, for known invoices and tracks."""
    lines = invoice_line.select("invoice_id", "track_id")
    known = lines.join(track.select("track_id"), "track_id", "left_semi")
    return known.join(invoice.select("invoice_id"), "invoice_id", "left_semi").distinct()


def _dealt(rows: DataFrame, number: int, *keys: str) -> DataFrame:
    """The rows dealt by their keys to tasks of about TASK_ROWS rows; number is how many they are at most."""
    return rows.repartition(max(1, math.ceil(number / TASK_ROWS)), *keys)


def _pairs(items: DataFrame, block: int) -> DataFrame:
    """(a, b), a < b, for each two tracks of an invoice, once per invoice."""
    sizes = items.groupBy("invoice_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = items.join(sizes.where("blocks > 1"), "invoice_id", "left").select(
        "invoice_id", "track_id", F.coalesce("blocks", F.lit(1)).alias("blocks")
    )
    own = F.pmod(F.xxhash64("track_id"), F.col("blocks")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = dealt.select("invoice_id", F.col("track_id").alias("a"), own.alias("i"), others.alias("j"))
    second = dealt.select("invoice_id", F.col("track_id").alias("b"), own.alias("j"), others.alias("i"))
    return first.join(second, ["invoice_id", "i", "j"]).where("a < b").select("a", "b")


def _top(rows: DataFrame, group: str, best_first: list[Column], top: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*best_first))
    return rows.withColumn("rank", rank).where(F.col("rank") <= top)


def bought_together(items: DataFrame, top: int = TOP, block: int = BLOCK) -> DataFrame:
    """For each track the tracks most often on the same invoice; ties by smaller other_id."""
    sizes = items.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = sizes.agg(F.coalesce(F.sum(F.expr("n * (n - 1) div 2")), F.lit(0))).first()[0]
    counted = _dealt(_pairs(items, block), pairs, "a", "b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))
    sides = [F.struct(F.col(x).alias("track_id"), F.col(y).alias("other_id")) for x, y in ("ab", "ba")]
    both = counted.select(F.explode(F.array(*sides)).alias("pair"), "together").select("pair.*", "together")
    best = _top(both, "track_id", [F.desc("together"), F.asc("other_id")], top)
    invoices = items.groupBy("track_id").agg(F.count(F.lit(1)).alias("invoices"))
    return best.join(invoices, "track_id").select(
        "track_id", "rank", "other_id", "together", (F.col("together") / F.col("invoices")).alias("share")
    )


def tracks_bought_together(invoice: DataFrame, invoice_line: DataFrame, track: DataFrame) -> DataFrame:
    return bought_together(materialize(tracks_by_invoice(invoice, invoice_line, track), "invoice-tracks"))


def tracks_owned(shopper: DataFrame, invoice: DataFrame, items: DataFrame) -> DataFrame:
    """(customer_id, track_id) once each, for every shopper and track it has bought."""
    bought = invoice.select("invoice_id", "customer_id").join(shopper.select("customer_id"), "customer_id", "left_semi")
    return items.join(bought, "invoice_id").select("customer_id", "track_id").distinct()


def recommend(owned: DataFrame, together: DataFrame, top: int = TOP) -> DataFrame:
    """For each customer the tracks not owned yet with the highest sum of `together` over the
    owned tracks; ties by smaller track_id."""
    others = owned.join(together.select("track_id", "other_id", "together"), "track_id").select(
        "customer_id", F.col("other_id").alias("track_id"), "together"
    )
    scores = (
        _dealt(others, owned.count() * top, "customer_id", "track_id")
        .groupBy("customer_id", "track_id")
        .agg(F.sum("together").alias("score"))
        .join(owned, ["customer_id", "track_id"], "left_anti")
    )
    return _top(scores, "customer_id", [F.desc("score"), F.asc("track_id")], top)


def customer_recommendations(
    shopper: DataFrame, invoice: DataFrame, invoice_line: DataFrame, track: DataFrame
) -> DataFrame:
    items = materialize(tracks_by_invoice(invoice, invoice_line, track), "invoice-tracks")
    owned = materialize(tracks_owned(shopper, invoice, items), "tracks-owned")
    found = recommend(owned, bought_together(items))
    return found.join(track.select("track_id", "name"), "track_id").select(
        "customer_id", "rank", "track_id", "name", "score"
    )


def _best_sellers(items: DataFrame, owned: DataFrame, customers: DataFrame, top: int) -> DataFrame:
    """For each customer the tracks on most invoices that it doesn't own.

    A customer who owns n tracks finds its `top` among the first n + top best sellers, so
    the list is read by place, and the places of owned tracks (one number each) are taken out.
    """
    sold = items.groupBy("track_id").agg(F.count(F.lit(1)).alias("invoices"))
    listed = number_in_order(sold, [F.desc("invoices"), F.asc("track_id")], "place").select("track_id", "place")
    places = owned.join(listed, "track_id").groupBy("customer_id").agg(F.array_sort(F.collect_list("place")).alias("own"))
    # The k-th owned place p (k from 0) leaves p - k - 1 places before it free.
    own = F.coalesce("own", F.array().cast("array<bigint>"))
    taken = F.filter(own, lambda p, k: p - k - 1 < top)
    free = F.array_except(F.sequence(F.lit(1).cast("bigint"), F.lit(top) + F.size(taken)), taken)
    wanted = customers.join(places, "customer_id", "left").select("customer_id", F.posexplode(free).alias("rank", "place"))
    return wanted.join(listed, "place").select("customer_id", (F.col("rank") + 1).alias("rank"), "track_id")


def recommendation_backtest(
    shopper: DataFrame, invoice: DataFrame, invoice_line: DataFrame, track: DataFrame, cutoff: str, top: int = TOP
) -> DataFrame:
    """How many tracks recommended from invoices before the cut-off were bought later, by rank.

    Tested are the shoppers that get a recommendation and buy a known track later. For
    comparison the same shoppers get the best-selling tracks that they don't own.
    """
    border = F.lit(cutoff).cast("timestamp_ntz")
    past, future = invoice.where(F.col("invoice_date") < border), invoice.where(F.col("invoice_date") >= border)
    items = materialize(tracks_by_invoice(past, invoice_line, track), "past-tracks")
    owned = materialize(tracks_owned(shopper, past, items), "past-owned")
    later = tracks_owned(shopper, future, tracks_by_invoice(future, invoice_line, track))
    later = materialize(later, "later-tracks")
    found = materialize(recommend(owned, bought_together(items, top), top), "past-recommendations")
    tested = materialize(
        found.select("customer_id").distinct().join(later, "customer_id", "left_semi"), "tested-customers"
    )
    offers = found.join(tested, "customer_id", "left_semi").select(F.lit(TOGETHER).alias("method"), "customer_id", "rank", "track_id")
    plain = _best_sellers(items, owned.join(tested, "customer_id", "left_semi"), tested, top)
    offers = offers.unionByName(plain.withColumn("method", F.lit(BEST_SELLERS)))
    hits = offers.join(later.withColumn("_bought", F.lit(1)), ["customer_id", "track_id"], "left")
    counted = hits.groupBy("method", "rank").agg(F.count(F.lit(1)).alias("recommended"), F.count("_bought").alias("bought"))
    return counted.withColumn("rate", F.col("bought") / F.col("recommended"))


# Expected-result SQL (DuckDB) over views named like the tables.
_ITEMS_SQL = """
SELECT DISTINCT invoice_id, track_id FROM invoice_line
WHERE invoice_id IN (SELECT invoice_id FROM {invoice}) AND track_id IN (SELECT track_id FROM track)"""

_TOGETHER_SQL = """
SELECT track_id, CAST(rank AS INTEGER) AS rank, other_id, together, together / n AS share FROM (
  SELECT a.track_id, b.track_id AS other_id, count(*) AS together,
         row_number() OVER (PARTITION BY a.track_id ORDER BY count(*) DESC, b.track_id) AS rank
  FROM {items} a JOIN {items} b ON a.invoice_id = b.invoice_id AND a.track_id <> b.track_id
  GROUP BY a.track_id, b.track_id)
JOIN (SELECT track_id, count(*) AS n FROM {items} GROUP BY track_id) USING (track_id)
WHERE rank <= 10"""

TRACKS_BOUGHT_TOGETHER_SQL = f"WITH i AS ({_ITEMS_SQL.format(invoice='invoice')})" + _TOGETHER_SQL.format(items="i")

_RECOMMENDED_SQL = """
i AS ({items}), t AS ({together}),
o AS (SELECT DISTINCT customer_id, track_id FROM i JOIN {invoice} USING (invoice_id)
      WHERE customer_id IN (SELECT customer_id FROM shopper)),
s AS (SELECT o.customer_id, t.other_id AS track_id, CAST(sum(t.together) AS BIGINT) AS score
      FROM o JOIN t USING (track_id) GROUP BY o.customer_id, t.other_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, track_id) AS INTEGER) AS rank
      FROM s ANTI JOIN o USING (customer_id, track_id))"""

CUSTOMER_RECOMMENDATIONS_SQL = (
    "WITH "
    + _RECOMMENDED_SQL.format(items=_ITEMS_SQL.format(invoice="invoice"), together=_TOGETHER_SQL.format(items="i"), invoice="invoice")
    + " SELECT customer_id, rank, track_id, name, score FROM r JOIN track USING (track_id) WHERE rank <= 10"
)

RECOMMENDATION_BACKTEST_SQL = (
    "WITH past AS (SELECT * FROM invoice WHERE invoice_date < TIMESTAMP '{cutoff}'), "
    + _RECOMMENDED_SQL.format(items=_ITEMS_SQL.format(invoice="past"), together=_TOGETHER_SQL.format(items="i"), invoice="past")
    + """,
l AS (SELECT DISTINCT customer_id, track_id FROM invoice JOIN invoice_line USING (invoice_id)
      WHERE invoice_date >= TIMESTAMP '{cutoff}' AND track_id IN (SELECT track_id FROM track)),
c AS (SELECT DISTINCT customer_id FROM r WHERE customer_id IN (SELECT customer_id FROM l)),
b AS (SELECT customer_id, track_id, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, track_id) AS rank
      FROM c CROSS JOIN (SELECT track_id, count(*) AS n FROM i GROUP BY track_id) ANTI JOIN o USING (customer_id, track_id)),
m AS (SELECT 'together' AS method, customer_id, track_id, rank FROM r WHERE customer_id IN (SELECT customer_id FROM c)
      UNION ALL SELECT 'best_sellers', customer_id, track_id, rank FROM b)
SELECT method, CAST(rank AS INTEGER) AS rank, count(*) AS recommended, count(l.track_id) AS bought,
       count(l.track_id) / count(*) AS rate
FROM m LEFT JOIN l USING (customer_id, track_id) WHERE rank <= 10 GROUP BY method, rank"""
)

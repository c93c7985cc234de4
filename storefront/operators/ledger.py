"""Ledger reads: invoice detail, nested relations and sales reports.

Sales aggregate the invoice_line fact table by track, genre, month or
customer. All folds have a map-side partial step, so a best-selling track or a
reseller customer with a large share of the lines is combined inside each
input task before the shuffle. Money sums are exact decimals; the quantile
report uses Spark's mergeable quantile sketch, combined the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.operators.catalog import enrich_tracks
from storefront.session import materialize

MONEY_SUM = "decimal(38,2)"


def invoice_detail(
    invoice_line: DataFrame, invoice: DataFrame, shopper: DataFrame, track: DataFrame
) -> DataFrame:
    """Every line with its invoice date and customer, the customer's name and the track's
    name; a missing parent gives nulls and drops no line."""
    heads = invoice.select("invoice_id", "invoice_date", "customer_id")
    names = shopper.select("customer_id", "first_name", "last_name")
    tracks = track.select("track_id", F.col("name").alias("track_name"))
    return (
        invoice_line.join(heads, "invoice_id", "left")
        .join(names, "customer_id", "left")
        .join(tracks, "track_id", "left")
        .select(
            "invoice_line_id",
            "invoice_id",
            "track_id",
            "unit_price",
            "quantity",
            "invoice_date",
            "customer_id",
            "first_name",
            "last_name",
            "track_name",
        )
    )


def nest_children(
    parent: DataFrame,
    parent_cols: list[str],
    key: str,
    child: DataFrame,
    child_key: str,
    fields: list[str],
    name: str,
) -> DataFrame:
    """Each parent row with the list of its children as structs, in ascending order
    of the first field (the child's key).

    Children are grouped by their foreign key first (partial lists combine
    map-side) and then left-joined, so a parent without children gets [].
    """
    nested = (
        child.where(F.col(child_key).isNotNull())
        .groupBy(F.col(child_key).alias(key))
        .agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("_kids"))
    )
    empty = F.array().cast(f"array<{nested.schema['_kids'].dataType.elementType.simpleString()}>")
    kids = F.coalesce(F.col("_kids"), empty)
    return parent.join(nested, key, "left").select(*parent_cols, kids.alias(name))


def artist_albums(artist: DataFrame, album: DataFrame) -> DataFrame:
    return nest_children(
        artist, ["artist_id", "name"], "artist_id", album, "artist_id", ["album_id", "title"], "albums"
    )


def album_tracks(album: DataFrame, track: DataFrame) -> DataFrame:
    return nest_children(
        album,
        ["album_id", "title"],
        "album_id",
        track,
        "album_id",
        ["track_id", "name", "unit_price"],
        "tracks",
    )


def customer_invoices(shopper: DataFrame, invoice: DataFrame) -> DataFrame:
    return nest_children(
        shopper,
        ["customer_id"],
        "customer_id",
        invoice,
        "customer_id",
        ["invoice_id", "invoice_date", "total"],
        "invoices",
    )


def invoice_lines_nested(invoice: DataFrame, invoice_line: DataFrame) -> DataFrame:
    return nest_children(
        invoice,
        ["invoice_id", "customer_id", "invoice_date", "total"],
        "invoice_id",
        invoice_line,
        "invoice_id",
        ["invoice_line_id", "track_id", "unit_price", "quantity"],
        "lines",
    )


def customer_spend(shopper: DataFrame, invoice: DataFrame) -> DataFrame:
    """Per customer: invoices, exact total spent, first and last purchase."""
    spend = invoice.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("total").alias("_spent"),
        F.min("invoice_date").alias("first_at"),
        F.max("invoice_date").alias("last_at"),
    )
    return shopper.select("customer_id").join(spend, "customer_id", "left").select(
        "customer_id",
        F.coalesce("_n", F.lit(0)).alias("invoices"),
        F.coalesce(F.col("_spent"), F.lit(0)).cast(MONEY_SUM).alias("spent"),
        "first_at",
        "last_at",
    )


def _line_revenue() -> F.Column:
    return F.when(
        F.col("unit_price").isNotNull() & F.col("quantity").isNotNull(),
        F.col("unit_price") * F.col("quantity"),
    )


def line_sales(invoice_line: DataFrame) -> DataFrame:
    """Per track_id: line count, units and exact revenue."""
    return invoice_line.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(_line_revenue()).alias("revenue"),
    )


def track_sales(
    invoice_line: DataFrame, track: DataFrame, album: DataFrame, artist: DataFrame, genre: DataFrame
) -> DataFrame:
    """Every catalog track with its enriched names, lines, units and revenue."""
    named = enrich_tracks(track, album, artist, genre).select("track_id", "name", "album", "artist", "genre")
    return named.join(line_sales(invoice_line), "track_id", "left").select(
        "track_id",
        "name",
        "album",
        "artist",
        "genre",
        F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )


def sales_by_genre_month(
    invoice_line: DataFrame, invoice: DataFrame, track: DataFrame, genre: DataFrame
) -> DataFrame:
    """Monthly units and revenue per genre; lines of unknown genre form a null group."""
    dated = invoice.where(F.col("invoice_date").isNotNull()).select(
        "invoice_id", F.trunc(F.to_date("invoice_date"), "month").alias("month")
    )
    genres = F.broadcast(genre.select("genre_id", F.col("name").alias("genre")))
    track_genre = track.select("track_id", "genre_id").join(genres, "genre_id", "left_semi")
    lines = (
        invoice_line.join(dated, "invoice_id")
        .join(track_genre, "track_id", "left")
        .groupBy("month", "genre_id")
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
            F.coalesce(F.sum(_line_revenue()), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        )
    )
    return lines.join(genres, "genre_id", "left").select("month", "genre_id", "genre", "units", "revenue")


def top_tracks(invoice_line: DataFrame, track: DataFrame, top: int = 10) -> DataFrame:
    """The best-selling catalog tracks by units, ties to the smaller track_id."""
    sold = line_sales(invoice_line).where(F.col("units") > 0).join(
        track.select("track_id", "name"), "track_id"
    )
    best = sold.orderBy(F.desc("units"), F.asc("track_id")).limit(top)
    order = Window.orderBy(F.desc("units"), F.asc("track_id"))
    return best.select(
        F.row_number().over(order).cast("int").alias("rank"), "track_id", "name", F.col("units").cast("bigint")
    )


def distinct_buyers_approx(invoice_line: DataFrame, invoice: DataFrame) -> DataFrame:
    """Distinct buying customers per track, for every track_id in the ledger.

    A HyperLogLog sketch misses by one or two on the many tracks with only a
    handful of buyers, which breaks a relative error bound, so the count is
    made exact instead at the same scale: distinct (track, customer) pairs are
    aggregated first, then counted per track. Both steps combine map-side, so a
    best-selling track never gathers its raw lines in one task.
    """
    buyers = invoice.select("invoice_id", "customer_id")
    pairs = (
        invoice_line.where(F.col("track_id").isNotNull())
        .select("track_id", "invoice_id")
        .join(buyers, "invoice_id", "left")
        .select("track_id", "customer_id")
        .distinct()
    )
    return pairs.groupBy("track_id").agg(F.count("customer_id").cast("double").alias("buyers"))


def invoice_total_quantiles(
    invoice: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of invoice totals; rank error at most n / accuracy."""
    probs = F.array(*[F.lit(q) for q in quantiles])
    values = invoice.agg(F.percentile_approx("total", probs, accuracy).alias("v"))
    return values.where(F.col("v").isNotNull()).select(
        F.explode(F.arrays_zip(probs.alias("q"), F.col("v").alias("value"))).alias("p")
    ).select(F.col("p.q").cast("double").alias("q"), F.col("p.value").cast("decimal(10,2)").alias("value"))


def customer_retention(shopper: DataFrame, invoice: DataFrame) -> DataFrame:
    """Per cohort (month of the first purchase) and month since: customers who bought, and for how much.

    Every cohort has a row for each month up to the latest purchase of all customers.
    """
    dated = invoice.where(F.col("invoice_date").isNotNull()).join(shopper.select("customer_id"), "customer_id", "left_semi")
    month = F.trunc(F.col("invoice_date"), "month")
    monthly = dated.groupBy("customer_id", month.alias("month")).agg(F.sum("total").alias("spent"))
    # At most one row for each month remains of a customer.
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    month_no = F.months_between("month", "cohort").cast("int")
    active = materialize(
        monthly.withColumn("cohort", cohort)
        .groupBy("cohort", month_no.alias("month_no"))
        .agg(F.count(F.lit(1)).alias("active"), F.sum("spent").alias("revenue"), F.max("month").alias("month")),
        "active-customers",
    )
    latest = active.agg(F.max("month")).scalar()
    sizes = active.where("month_no = 0").select("cohort", F.col("active").alias("customers"))
    last = F.months_between(latest, F.col("cohort")).cast("int")
    every = sizes.select("*", F.explode(F.sequence(F.lit(0), last)).alias("month_no"))
    return every.join(active.drop("month"), ["cohort", "month_no"], "left").select(
        "cohort",
        "month_no",
        "customers",
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("customers")).alias("share"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )


# Expected-result SQL (DuckDB) over views named like the tables.
INVOICE_DETAIL_SQL = """
SELECT l.invoice_line_id, l.invoice_id, l.track_id, l.unit_price, l.quantity,
       i.invoice_date, i.customer_id, s.first_name, s.last_name, t.name AS track_name
FROM invoice_line l
LEFT JOIN invoice i ON i.invoice_id = l.invoice_id
LEFT JOIN shopper s ON s.customer_id = i.customer_id
LEFT JOIN track t ON t.track_id = l.track_id
"""

ARTIST_ALBUMS_SQL = """
SELECT a.artist_id, a.name,
  coalesce((SELECT list({'album_id': al.album_id, 'title': al.title} ORDER BY al.album_id)
            FROM album al WHERE al.artist_id = a.artist_id), []) AS albums
FROM artist a
"""

ALBUM_TRACKS_SQL = """
SELECT a.album_id, a.title,
  coalesce((SELECT list({'track_id': t.track_id, 'name': t.name, 'unit_price': t.unit_price}
                        ORDER BY t.track_id)
            FROM track t WHERE t.album_id = a.album_id), []) AS tracks
FROM album a
"""

CUSTOMER_INVOICES_SQL = """
SELECT s.customer_id,
  coalesce((SELECT list({'invoice_id': i.invoice_id, 'invoice_date': i.invoice_date, 'total': i.total}
                        ORDER BY i.invoice_id)
            FROM invoice i WHERE i.customer_id = s.customer_id), []) AS invoices
FROM shopper s
"""

INVOICE_LINES_NESTED_SQL = """
SELECT i.invoice_id, i.customer_id, i.invoice_date, i.total,
  coalesce((SELECT list({'invoice_line_id': l.invoice_line_id, 'track_id': l.track_id,
                         'unit_price': l.unit_price, 'quantity': l.quantity} ORDER BY l.invoice_line_id)
            FROM invoice_line l WHERE l.invoice_id = i.invoice_id), []) AS lines
FROM invoice i
"""

CUSTOMER_SPEND_SQL = """
SELECT s.customer_id, count(i.invoice_id) AS invoices,
       CAST(coalesce(sum(i.total), 0) AS DECIMAL(38,2)) AS spent,
       min(i.invoice_date) AS first_at, max(i.invoice_date) AS last_at
FROM shopper s LEFT JOIN invoice i ON i.customer_id = s.customer_id
GROUP BY s.customer_id
"""

TRACK_SALES_SQL = """
WITH e AS (
  SELECT t.track_id, t.name, al.title AS album, ar.name AS artist, g.name AS genre
  FROM track t
  LEFT JOIN album al ON al.album_id = t.album_id
  LEFT JOIN artist ar ON ar.artist_id = al.artist_id
  LEFT JOIN genre g ON g.genre_id = t.genre_id),
s AS (SELECT track_id, count(*) AS lines, sum(quantity) AS units,
             sum(CASE WHEN unit_price IS NOT NULL AND quantity IS NOT NULL THEN unit_price * quantity END) AS revenue
      FROM invoice_line GROUP BY track_id)
SELECT e.track_id, e.name, e.album, e.artist, e.genre, coalesce(s.lines, 0) AS lines,
       CAST(coalesce(s.units, 0) AS BIGINT) AS units,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(38,2)) AS revenue
FROM e LEFT JOIN s USING (track_id)
"""

SALES_BY_GENRE_MONTH_SQL = """
WITH l AS (
  SELECT CAST(date_trunc('month', i.invoice_date) AS DATE) AS month,
         CASE WHEN g.genre_id IS NOT NULL THEN t.genre_id END AS genre_id,
         l.quantity, l.unit_price
  FROM invoice_line l
  JOIN invoice i ON i.invoice_id = l.invoice_id AND i.invoice_date IS NOT NULL
  LEFT JOIN track t ON t.track_id = l.track_id
  LEFT JOIN genre g ON g.genre_id = t.genre_id)
SELECT l.month, l.genre_id, g.name AS genre,
       CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(CASE WHEN l.unit_price IS NOT NULL AND l.quantity IS NOT NULL
                              THEN l.unit_price * l.quantity END), 0) AS DECIMAL(38,2)) AS revenue
FROM l LEFT JOIN genre g ON g.genre_id = l.genre_id
GROUP BY l.month, l.genre_id, g.name
"""

TOP_TRACKS_SQL = """
WITH s AS (SELECT l.track_id, t.name, sum(l.quantity) AS units
           FROM invoice_line l JOIN track t ON t.track_id = l.track_id GROUP BY l.track_id, t.name)
SELECT CAST(row_number() OVER (ORDER BY units DESC, track_id) AS INTEGER) AS rank,
       track_id, name, CAST(units AS BIGINT) AS units
FROM s WHERE units > 0 ORDER BY units DESC, track_id LIMIT 10
"""

DISTINCT_BUYERS_EXACT_SQL = """
SELECT l.track_id, CAST(count(DISTINCT i.customer_id) AS DOUBLE) AS buyers
FROM invoice_line l LEFT JOIN invoice i ON i.invoice_id = l.invoice_id
WHERE l.track_id IS NOT NULL
GROUP BY l.track_id
"""

CUSTOMER_RETENTION_SQL = """
WITH i AS (SELECT customer_id, date_trunc('month', invoice_date)::DATE AS month, total FROM invoice
           WHERE invoice_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM shopper)),
f AS (SELECT customer_id, min(month) AS cohort FROM i GROUP BY customer_id),
c AS (SELECT cohort, count(*) AS customers FROM f GROUP BY cohort),
m AS (SELECT cohort, customers, CAST(unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM i)) + 1)) AS INTEGER) AS month_no FROM c),
a AS (SELECT cohort, date_diff('month', cohort, month) AS month_no, count(DISTINCT customer_id) AS active, sum(total) AS revenue
      FROM i JOIN f USING (customer_id) GROUP BY ALL)
SELECT cohort, month_no, customers, coalesce(active, 0) AS active, coalesce(active, 0) / customers AS share,
       CAST(coalesce(revenue, 0) AS DECIMAL(38, 2)) AS revenue
FROM m LEFT JOIN a USING (cohort, month_no)
"""

"""Checkout: every purchase request becomes an invoice with lines, or a reject.

Two rule sets exist. The strict one (the default) charges each distinct known
track once and refuses a basket with no known track; the lenient one charges
every occurrence and issues a 0.00 invoice for a basket with none. Both classify
each request once, in this order, first reason winning:

* strict:  malformed, customer_not_found, tracks_not_found, null_price, total_overflow
* lenient: malformed, customer_not_found, null_price, total_overflow

Everything the batch emits (invoices, lines, receipts, rejects) is derived from
one classified frame. New invoice and line keys continue the stored ledger and
are dense and repeatable: they depend on request ids, never on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront import schemas
from storefront.functions.ids import assign_dense_ids, default_buckets, max_key, range_bounds, running_offsets
from storefront.functions.text import iso_timestamp
from storefront.session import materialize
from storefront.operators.baskets import (
    customer_names,
    fold_lines,
    priced_bag,
    priced_set,
    requests,
    track_names_by_id,
)

STRICT = "strict"
LENIENT = "lenient"

RESULT_COLUMNS = [
    "request_id",
    "status",
    "reason",
    "customer_id",
    "invoice_id",
    "total",
    "line_count",
    "invoice_date",
]


@dataclass
class CheckoutBatch:
    """All outputs of one checkout run; each is a lazy DataFrame.

    Every output comes from one written classification that holds each basket's priced lines,
    so an invoice and its lines always agree, even if prices change meanwhile.
    """

    numbered: DataFrame
    refused: DataFrame
    mode: str
    line_start: F.Column
    bounds: list[int]

    @property
    def results(self) -> DataFrame:
        return self.numbered.select(*_invoice_columns()).unionByName(self.refused)

    @property
    def invoices(self) -> DataFrame:
        return self.numbered.select(*_invoice_columns()).select(
            "invoice_id", "customer_id", "invoice_date", "total", "request_id"
        )

    @property
    def billed_tracks(self) -> DataFrame:
        """(request_id, track_id) of every invoice line."""
        return self.numbered.select("request_id", F.explode("_lines.track_id").alias("track_id"))

    @property
    def records(self) -> DataFrame:
        """Results with each invoice's lines nested (none for rejects)."""
        first = F.col("_line_base") + 1
        lines = F.transform(
            "_lines",
            lambda line, place: F.struct(
                (first + place).cast("bigint").alias("invoice_line_id"),
                line["track_id"].alias("track_id"),
                line["unit_price"].alias("unit_price"),
                line["quantity"].alias("quantity"),
            ),
        )
        invoiced = self._with_line_base().select(*_invoice_columns(), lines.alias("lines"))
        nothing = F.array().cast(invoiced.schema["lines"].dataType)
        return invoiced.unionByName(self.refused.withColumn("lines", nothing))

    @property
    def lines(self) -> DataFrame:
        """Invoice lines; keys continue the stored lines in (invoice_id, track or position) order."""
        placed = self._with_line_base().select(
            "invoice_id", "request_id", "_line_base", F.posexplode("_lines").alias("_place", "_line")
        )
        return placed.select(
            (F.col("_line_base") + F.col("_place") + 1).cast("bigint").alias("invoice_line_id"),
            "invoice_id",
            "request_id",
            "_line.*",
        )

    def _with_line_base(self) -> DataFrame:
        """Invoices with the key before their first line: the stored maximum plus the line count
        of all earlier invoices, a running sum computed range by range."""
        return running_offsets(
            self.numbered,
            ["request_id"],
            "_line_base",
            weight=F.col("_line_count"),
            start=self.line_start,
            bounds=self.bounds,
        )


def _invoice_columns() -> list[F.Column]:
    return [
        F.col("request_id"),
        F.lit("invoiced").alias("status"),
        F.lit(None).cast("string").alias("reason"),
        F.col("customer_id"),
        F.col("invoice_id"),
        F.col("_total").cast("decimal(10,2)").alias("total"),
        F.col("_line_count").cast("int").alias("line_count"),
        F.col("requested_at").alias("invoice_date"),
    ]


def _malformed() -> F.Column:
    return (
        F.col("customer_id").isNull()
        | F.col("track_ids").isNull()
        | F.exists("track_ids", lambda x: x.isNull())
    )


def _known_customers(shopper: DataFrame) -> DataFrame:
    return shopper.select("customer_id", F.lit(True).alias("_customer_known"))


def classify(
    purchase_request: DataFrame,
    shopper: DataFrame,
    track: DataFrame,
    mode: str = STRICT,
) -> DataFrame:
    """Classify each distinct request: request_id, customer_id, requested_at, reason (null
    when invoiced), _total, _line_count and _lines.

    _lines are the basket's priced lines by track or, in lenient mode, by basket position,
    which they carry too. A basket is one request body, so they fit into its row.
    """
    reqs = requests(purchase_request)
    lines = priced_set(reqs, track) if mode == STRICT else priced_bag(reqs, track)
    fields = ["track_id", "unit_price", "quantity"]
    line = F.struct(*(fields if mode == STRICT else ["position", *fields]))
    folded = fold_lines(lines, F.array_sort(F.collect_list(line)).alias("_lines"))
    joined = reqs.join(folded, "request_id", "left").join(
        _known_customers(shopper), "customer_id", "left"
    )
    line_count = F.coalesce(F.col("line_count"), F.lit(0))
    total = F.when(F.col("line_count").isNull(), F.lit(0).cast("decimal(20,2)")).otherwise(F.col("total"))
    has_null_price = F.coalesce(F.col("has_null_price"), F.lit(False))
    reason = F.when(_malformed(), "malformed").when(
        F.col("_customer_known").isNull(), "customer_not_found"
    )
    if mode == STRICT:
        reason = reason.when(line_count == 0, "tracks_not_found")
    reason = reason.when(has_null_price, "null_price").when(
        total > F.lit(schemas.MAX_MONEY).cast("decimal(20,2)"), "total_overflow"
    )
    return joined.select(
        "request_id",
        "customer_id",
        "requested_at",
        reason.alias("reason"),
        total.alias("_total"),
        line_count.alias("_line_count"),
        "_lines",
    )


def run_checkout(
    purchase_request: DataFrame,
    shopper: DataFrame,
    track: DataFrame,
    invoice: DataFrame,
    invoice_line: DataFrame | None = None,
    mode: str = STRICT,
) -> CheckoutBatch:
    """Classify, number and price a batch of requests against the stored ledger."""
    # Invoices, lines, rejects and key ranges all read the classification: write it once.
    classified = materialize(classify(purchase_request, shopper, track, mode), f"checkout-{mode}")
    invoiced = classified.where(F.col("reason").isNull())
    # One quantile pass over the raw request ids serves both invoice and line keys.
    bounds = range_bounds(purchase_request.select("request_id"), "request_id", default_buckets(classified))
    numbered = assign_dense_ids(
        invoiced,
        ["request_id"],
        "invoice_id",
        start=max_key(invoice, "invoice_id"),
        bounds=bounds,
    )
    refused = classified.where(F.col("reason").isNotNull()).select(
        "request_id",
        F.lit("rejected").alias("status"),
        "reason",
        "customer_id",
        F.lit(None).cast("bigint").alias("invoice_id"),
        F.lit(None).cast("decimal(10,2)").alias("total"),
        F.lit(None).cast("int").alias("line_count"),
        F.col("requested_at").alias("invoice_date"),
    )
    line_start = max_key(invoice_line, "invoice_line_id") if invoice_line is not None else F.lit(0)
    return CheckoutBatch(
        numbered=numbered,
        refused=refused,
        mode=mode,
        line_start=line_start,
        bounds=bounds,
    )


def checkout_strict(purchase_request, shopper, track, invoice) -> DataFrame:
    return run_checkout(purchase_request, shopper, track, invoice, None, STRICT).results


def checkout_lenient(purchase_request, shopper, track, invoice) -> DataFrame:
    return run_checkout(purchase_request, shopper, track, invoice, None, LENIENT).results


def checkout_strict_lines(purchase_request, shopper, track, invoice, invoice_line) -> DataFrame:
    return run_checkout(purchase_request, shopper, track, invoice, invoice_line, STRICT).lines


def checkout_lenient_lines(purchase_request, shopper, track, invoice, invoice_line) -> DataFrame:
    return run_checkout(purchase_request, shopper, track, invoice, invoice_line, LENIENT).lines


def receipts(batch: CheckoutBatch, shopper: DataFrame, track: DataFrame) -> DataFrame:
    """The buyer's receipt per invoice: customer name, track names, total, ISO date."""
    names = track_names_by_id(batch.billed_tracks, track)
    return (
        batch.invoices.join(customer_names(shopper), "customer_id", "left")
        .join(names, "request_id", "left")
        .select(
            "invoice_id",
            "request_id",
            "customer_id",
            F.coalesce("customer", F.lit("")).alias("customer"),
            F.coalesce("names", F.array().cast("array<string>")).alias("tracks"),
            F.col("total").cast("double").alias("total"),
            iso_timestamp(F.col("invoice_date")).alias("date"),
        )
    )


def checkout_receipts(purchase_request, shopper, track, invoice) -> DataFrame:
    batch = run_checkout(purchase_request, shopper, track, invoice, None, STRICT)
    return receipts(batch, shopper, track)


def receipts_json(receipt_rows: DataFrame) -> DataFrame:
    """One JSON object per receipt with keys invoice_id, customer, tracks, total, date;
    null values are written as JSON null, never dropped."""
    body = F.struct("invoice_id", "customer", "tracks", "total", "date")
    return receipt_rows.select("invoice_id", F.to_json(body, {"ignoreNullFields": "false"}).alias("json"))


def write_receipts_json(receipt_rows: DataFrame, path: str) -> None:
    """Write receipts as a folder of JSON-lines files, null fields kept."""
    (
        receipt_rows.select("invoice_id", "customer", "tracks", "total", "date")
        .write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .json(path)
    )


def read_receipts_json(spark: SparkSession, path: str) -> DataFrame:
    """(invoice_id, json) of each receipt that write_receipts_json wrote."""
    invoice_id = F.get_json_object("value", "$.invoice_id").cast("bigint")
    return spark.read.text(path).select(invoice_id.alias("invoice_id"), F.col("value").alias("json"))


def checkout_mode_diff(purchase_request: DataFrame, shopper: DataFrame, track: DataFrame) -> DataFrame:
    """Requests the two rule sets bill differently (status, reason or total)."""

    def outcome(mode: str) -> DataFrame:
        billed = F.col("reason").isNull()
        return classify(purchase_request, shopper, track, mode).select(
            "request_id",
            F.when(billed, "invoiced").otherwise("rejected").alias(f"{mode}_status"),
            F.col("reason").alias(f"{mode}_reason"),
            F.when(billed, F.col("_total").cast("decimal(10,2)")).alias(f"{mode}_total"),
        )

    both = outcome(STRICT).join(outcome(LENIENT), "request_id")
    same = [F.col(f"{STRICT}_{c}").eqNullSafe(F.col(f"{LENIENT}_{c}")) for c in ("status", "reason", "total")]
    return both.where(~(same[0] & same[1] & same[2]))


def ledger_after(invoice: DataFrame, batch: CheckoutBatch) -> DataFrame:
    """Stored invoices (request_id null) plus the batch's new invoices."""
    stored = invoice.select(
        "invoice_id", "customer_id", "invoice_date", "total", F.lit(None).cast("bigint").alias("request_id")
    )
    return stored.unionByName(batch.invoices)


def assign_invoice_ids(purchase_request: DataFrame, invoice: DataFrame) -> DataFrame:
    """new_id = largest stored invoice_id + rank of the request in request_id order."""
    reqs = requests(purchase_request).select("request_id")
    return assign_dense_ids(
        reqs, ["request_id"], "new_id", start=max_key(invoice, "invoice_id"), bounds_from=purchase_request
    )


# Expected-result SQL (DuckDB) over views named like the tables.
_CLASSIFY_SQL = """
WITH r AS (SELECT DISTINCT * FROM purchase_request),
items AS ({items}),
f AS (SELECT request_id, count(*) AS n, count(unit_price) AS np, sum(unit_price) AS s
      FROM items JOIN track USING (track_id) GROUP BY request_id),
c AS (
  SELECT r.request_id, r.customer_id, r.requested_at,
    CASE WHEN r.customer_id IS NULL OR r.track_ids IS NULL
              OR len(list_filter(r.track_ids, lambda x: x IS NULL)) > 0 THEN 'malformed'
         WHEN r.customer_id NOT IN (SELECT customer_id FROM shopper) THEN 'customer_not_found'
         {not_found}
         WHEN f.np < f.n THEN 'null_price'
         WHEN f.s > 99999999.99 THEN 'total_overflow' END AS reason,
    coalesce(f.s, 0) AS total, coalesce(f.n, 0) AS line_count
  FROM r LEFT JOIN f USING (request_id))
SELECT request_id,
  CASE WHEN reason IS NULL THEN 'invoiced' ELSE 'rejected' END AS status,
  reason, customer_id,
  CASE WHEN reason IS NULL THEN (SELECT coalesce(max(invoice_id), 0) FROM invoice)
       + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id) END AS invoice_id,
  CASE WHEN reason IS NULL THEN CAST(total AS DECIMAL(10,2)) END AS total,
  CASE WHEN reason IS NULL THEN CAST(line_count AS INTEGER) END AS line_count,
  requested_at AS invoice_date
FROM c
"""

CHECKOUT_STRICT_SQL = _CLASSIFY_SQL.format(
    items="SELECT DISTINCT request_id, unnest(track_ids) AS track_id FROM r",
    not_found="WHEN coalesce(f.n, 0) = 0 THEN 'tracks_not_found'",
)

CHECKOUT_LENIENT_SQL = _CLASSIFY_SQL.format(
    items="SELECT request_id, unnest(track_ids) AS track_id FROM r",
    not_found="",
)

CHECKOUT_STRICT_LINES_SQL = (
    "WITH res AS ("
    + CHECKOUT_STRICT_SQL
    + """),
l AS (SELECT DISTINCT res.invoice_id, res.request_id, x.track_id
      FROM res JOIN (SELECT DISTINCT request_id, unnest(track_ids) AS track_id
                     FROM (SELECT DISTINCT * FROM purchase_request)) x USING (request_id)
      WHERE res.status = 'invoiced')
SELECT (SELECT coalesce(max(invoice_line_id), 0) FROM invoice_line)
         + row_number() OVER (ORDER BY l.invoice_id, l.track_id) AS invoice_line_id,
       l.invoice_id, l.request_id, l.track_id, t.unit_price, CAST(1 AS INTEGER) AS quantity
FROM l JOIN track t USING (track_id)
"""
)

CHECKOUT_LENIENT_LINES_SQL = (
    "WITH res AS ("
    + CHECKOUT_LENIENT_SQL
    + """),
x AS (SELECT request_id, CAST(generate_subscripts(track_ids, 1) - 1 AS INTEGER) AS position,
             unnest(track_ids) AS track_id
      FROM (SELECT DISTINCT * FROM purchase_request) WHERE track_ids IS NOT NULL),
l AS (SELECT res.invoice_id, res.request_id, x.position, x.track_id, t.unit_price
      FROM res JOIN x USING (request_id) JOIN track t ON t.track_id = x.track_id
      WHERE res.status = 'invoiced')
SELECT (SELECT coalesce(max(invoice_line_id), 0) FROM invoice_line)
         + row_number() OVER (ORDER BY invoice_id, position) AS invoice_line_id,
       invoice_id, request_id, position, track_id, unit_price, CAST(1 AS INTEGER) AS quantity
FROM l
"""
)

CHECKOUT_RECEIPTS_SQL = (
    "WITH res AS ("
    + CHECKOUT_STRICT_SQL
    + """),
items AS (SELECT DISTINCT request_id, unnest(track_ids) AS track_id
          FROM (SELECT DISTINCT * FROM purchase_request)),
names AS (SELECT i.request_id, list(t.name ORDER BY t.track_id) AS tracks
          FROM items i JOIN track t USING (track_id) GROUP BY i.request_id)
SELECT res.invoice_id, res.request_id, res.customer_id,
       concat_ws(' ', s.first_name, s.last_name) AS customer,
       coalesce(n.tracks, []) AS tracks,
       CAST(res.total AS DOUBLE) AS total,
       CASE WHEN microsecond(res.invoice_date) % 1000000 = 0
            THEN strftime(res.invoice_date, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(res.invoice_date, '%Y-%m-%dT%H:%M:%S.%f') END AS date
FROM res LEFT JOIN shopper s USING (customer_id) LEFT JOIN names n USING (request_id)
WHERE res.status = 'invoiced'
"""
)

CHECKOUT_MODE_DIFF_SQL = (
    "WITH s AS ("
    + CHECKOUT_STRICT_SQL
    + "), l AS ("
    + CHECKOUT_LENIENT_SQL
    + """)
SELECT s.request_id, s.status AS strict_status, s.reason AS strict_reason, s.total AS strict_total,
       l.status AS lenient_status, l.reason AS lenient_reason, l.total AS lenient_total
FROM s JOIN l USING (request_id)
WHERE s.status IS DISTINCT FROM l.status OR s.reason IS DISTINCT FROM l.reason
   OR s.total IS DISTINCT FROM l.total
"""
)

ASSIGN_IDS_SQL = """
SELECT request_id, (SELECT coalesce(max(invoice_id), 0) FROM invoice)
       + row_number() OVER (ORDER BY request_id) AS new_id
FROM (SELECT DISTINCT request_id FROM purchase_request)
"""

LEDGER_APPEND_SQL = (
    "WITH res AS ("
    + CHECKOUT_STRICT_SQL
    + """)
SELECT invoice_id, customer_id, invoice_date, total, CAST(NULL AS BIGINT) AS request_id FROM invoice
UNION ALL
SELECT invoice_id, customer_id, invoice_date, total, request_id FROM res WHERE status = 'invoiced'
"""
)

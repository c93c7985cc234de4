"""Carts rebuilt from the shop page's click log.

A click on a track toggles it in or out of the cart; a successful checkout
empties the cart and starts the next one, a failed checkout does not. Events of
a session are ordered by (ts, event_id).

Numbering carts needs, for every event, how many checkouts of its session came
before it: a running count per session. A single session (a bot, say) may hold
a large share of all events, so the running count is not one window over the
session. Each session is cut into time chunks; chunk totals are summed by a
window over the much smaller table of chunks, and each chunk is numbered by its
own window. The result equals the per-session window, and no task has to hold
more than one chunk of one session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefront.functions.rows import distinct_by_key
from storefront.session import materialize

TOGGLE = "toggle"
CHECKOUT_OK = "checkout_ok"
CHECKOUT_FAILED = "checkout_failed"

# Width of the time chunks a session is cut into for running counts.
CHUNK = "hour"


def click_events(shop_event: DataFrame) -> DataFrame:
    """One row per event_id; redelivered rows are identical copies."""
    return distinct_by_key(shop_event, "event_id")


def running_counts_by_session(events: DataFrame, flags: dict[str, Column], chunk: str = CHUNK) -> DataFrame:
    """Add '<name>' = number of earlier events of the same session with the flag set,
    for each flag, in (ts, event_id) order."""
    names = list(flags)
    flagged = events.select(
        "*", *[flag.cast("int").alias(f"_{n}") for n, flag in flags.items()]
    ).withColumn("_chunk", F.date_trunc(chunk, "ts"))
    totals = flagged.groupBy("session_id", "_chunk").agg(*[F.sum(f"_{n}").alias(f"_{n}_t") for n in names])
    earlier_chunks = Window.partitionBy("session_id").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunk_base = totals.select(
        "session_id",
        "_chunk",
        *[F.coalesce(F.sum(f"_{n}_t").over(earlier_chunks), F.lit(0)).alias(f"_{n}_b") for n in names],
    )
    earlier_rows = (
        Window.partitionBy("session_id", "_chunk")
        .orderBy("ts", "event_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within = flagged.select(
        "*", *[F.coalesce(F.sum(f"_{n}").over(earlier_rows), F.lit(0)).alias(f"_{n}_w") for n in names]
    )
    out = within.join(chunk_base, ["session_id", "_chunk"])
    for n in names:
        out = out.withColumn(n, (F.col(f"_{n}_b") + F.col(f"_{n}_w")).cast("int"))
    drop = ["_chunk"] + [f"_{n}{s}" for n in names for s in ("", "_b", "_w")]
    return out.drop(*drop)


def with_carts(events: DataFrame) -> DataFrame:
    """Events with cart_no (checkout_ok events strictly before) and checkouts_before
    (checkout events of either outcome strictly before)."""
    return running_counts_by_session(
        events,
        {
            "cart_no": F.col("action") == CHECKOUT_OK,
            "checkouts_before": F.col("action").isin(CHECKOUT_OK, CHECKOUT_FAILED),
        },
    )


def cart_segments(shop_event: DataFrame) -> DataFrame:
    """Each event with the number of its session's cart."""
    return with_carts(click_events(shop_event)).select("event_id", "session_id", "cart_no")


def _toggles(carted: DataFrame) -> DataFrame:
    return carted.where((F.col("action") == TOGGLE) & F.col("track_id").isNotNull())


def track_toggle_counts(carted: DataFrame) -> DataFrame:
    """Per (session, cart, track): toggle count and the last toggle's (ts, event_id)."""
    return _toggles(carted).groupBy("session_id", "cart_no", "track_id").agg(
        F.count(F.lit(1)).alias("toggles"),
        F.max(F.struct("ts", "event_id")).alias("last"),
    )


def cart_contents(shop_event: DataFrame) -> DataFrame:
    """Tracks left in each cart (toggled an odd number of times), positioned by last toggle."""
    counts = track_toggle_counts(with_carts(click_events(shop_event)))
    kept = counts.where(F.col("toggles") % 2 == 1)
    order = Window.partitionBy("session_id", "cart_no").orderBy("last")
    return kept.select(
        "session_id", "cart_no", "track_id", F.row_number().over(order).cast("int").alias("position")
    )


def cart_size(shop_event: DataFrame) -> DataFrame:
    """Per cart with at least one toggle: tracks kept and toggle events."""
    counts = track_toggle_counts(with_carts(click_events(shop_event)))
    return counts.groupBy("session_id", "cart_no").agg(
        F.count_if(F.col("toggles") % 2 == 1).alias("size"),
        F.sum("toggles").alias("toggles"),
    )


def abandoned_carts(shop_event: DataFrame, track: DataFrame) -> DataFrame:
    """Carts that keep tracks but were never bought, with their value at today's prices."""
    carted = materialize(with_carts(click_events(shop_event)), "carted-events")
    carts = carted.groupBy("session_id", "cart_no").agg(
        F.count_if(F.col("action") == CHECKOUT_OK).alias("bought"),
        F.count_if(F.col("action") == CHECKOUT_FAILED).alias("failed_checkouts"),
        F.max("ts").alias("last_at"),
    )
    kept = track_toggle_counts(carted).where(F.col("toggles") % 2 == 1)
    priced = kept.join(track.select("track_id", "unit_price"), "track_id", "left")
    contents = priced.groupBy("session_id", "cart_no").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.coalesce(F.sum("unit_price"), F.lit(0)).cast("decimal(38,2)").alias("value"),
        F.count_if(F.col("unit_price").isNull()).alias("unpriced"),
    )
    return contents.join(carts.where("bought = 0"), ["session_id", "cart_no"]).select(
        "session_id", "cart_no", "tracks", "value", "unpriced", "failed_checkouts", "last_at"
    )


def cart_checkout_baskets(shop_event: DataFrame) -> DataFrame:
    """The basket each checkout click submitted, in order of each track's last toggle.

    A toggle belongs to a checkout's basket when it is in the same cart and
    comes before it; with k = the number of checkout events before an event,
    that is: same session and cart, and k(toggle) <= k(checkout). Per track, the
    toggles are folded per k into a running parity; each stretch of k where the
    parity is odd puts the track into the baskets of exactly the checkouts in
    that stretch. Only basket members are ever produced, never toggle x
    checkout pairs.
    """
    # Checkouts, cart ends and toggle steps all read the numbered events: write them once.
    carted = materialize(with_carts(click_events(shop_event)), "carted-events")
    checkouts = carted.where(F.col("action").isin(CHECKOUT_OK, CHECKOUT_FAILED)).select(
        "event_id", "session_id", "cart_no", "action", "ts", F.col("checkouts_before").alias("k")
    )
    last_k = checkouts.groupBy("session_id", "cart_no").agg(F.max("k").alias("_last_k"))

    steps = _toggles(carted).groupBy("session_id", "cart_no", "track_id", F.col("checkouts_before").alias("k")).agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.struct("ts", "event_id")).alias("_last")
    )
    per_track = Window.partitionBy("session_id", "cart_no", "track_id").orderBy("k")
    stretches = (
        steps.withColumn("_parity", F.sum("_n").over(per_track.rowsBetween(Window.unboundedPreceding, 0)) % 2)
        .withColumn("_next_k", F.lead("k").over(per_track))
        .where(F.col("_parity") == 1)
        .join(last_k, ["session_id", "cart_no"])
    )
    stop = F.least(F.coalesce(F.col("_next_k") - 1, F.col("_last_k")), F.col("_last_k"))
    members = stretches.where(F.col("k") <= stop).select(
        "session_id",
        "track_id",
        "_last",
        F.explode(F.sequence(F.col("k"), stop)).alias("k"),
    )
    baskets = members.groupBy("session_id", "k").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_last").alias("last"), "track_id"))).alias("_items")
    )
    return checkouts.join(baskets, ["session_id", "k"], "left").select(
        "event_id",
        "session_id",
        "cart_no",
        "action",
        "ts",
        F.coalesce(
            F.transform("_items", lambda item: item["track_id"]), F.array().cast("array<bigint>")
        ).alias("track_ids"),
    )


def popular_tracks(shop_event: DataFrame, support: float = 0.01) -> DataFrame:
    """Tracks whose share of all track clicks is at least support.

    One scan of the click log: counts per track are combined map-side before a
    shuffle of at most (tasks x tracks) partial counts, and the total comes from
    the same scan as a scalar subquery. The counts are exact, so est is exact.
    """
    toggles = click_events(shop_event.where((F.col("action") == TOGGLE) & F.col("track_id").isNotNull()))
    total = toggles.agg(F.count(F.lit(1))).scalar()
    counts = toggles.groupBy("track_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(support) * total).select(
        "track_id", F.col("n").cast("double").alias("est")
    )


# Expected-result SQL (DuckDB) over views named like the tables.
CART_SEGMENTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM shop_event)
SELECT event_id, session_id,
  CAST(coalesce(sum(CASE WHEN action = 'checkout_ok' THEN 1 ELSE 0 END) OVER (
    PARTITION BY session_id ORDER BY ts, event_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS cart_no
FROM e
"""

_SEGMENTED_SQL = """
WITH e AS (SELECT DISTINCT * FROM shop_event),
seg AS (
  SELECT e.*,
    CAST(coalesce(sum(CASE WHEN action = 'checkout_ok' THEN 1 ELSE 0 END) OVER (
      PARTITION BY session_id ORDER BY ts, event_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS cart_no
  FROM e),
t AS (
  SELECT session_id, cart_no, track_id, count(*) AS toggles,
         max(ts) AS last_ts, arg_max(event_id, (ts, event_id)) AS last_id
  FROM seg WHERE action = 'toggle' AND track_id IS NOT NULL
  GROUP BY session_id, cart_no, track_id)
"""

CART_CONTENTS_SQL = (
    _SEGMENTED_SQL
    + """
SELECT session_id, cart_no, track_id,
  CAST(row_number() OVER (PARTITION BY session_id, cart_no ORDER BY last_ts, last_id) AS INTEGER) AS position
FROM t WHERE toggles % 2 = 1
"""
)

CART_SIZE_SQL = (
    _SEGMENTED_SQL
    + """
SELECT session_id, cart_no, count(*) FILTER (WHERE toggles % 2 = 1) AS size, sum(toggles) AS toggles
FROM t GROUP BY session_id, cart_no
"""
)

CART_CHECKOUT_BASKETS_SQL = """
WITH e AS (SELECT DISTINCT * FROM shop_event),
seg AS (
  SELECT e.*,
    CAST(coalesce(sum(CASE WHEN action = 'checkout_ok' THEN 1 ELSE 0 END) OVER (
      PARTITION BY session_id ORDER BY ts, event_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS cart_no
  FROM e),
c AS (SELECT * FROM seg WHERE action IN ('checkout_ok', 'checkout_failed')),
t AS (SELECT * FROM seg WHERE action = 'toggle' AND track_id IS NOT NULL),
p AS (
  SELECT c.event_id, t.track_id, count(*) AS n, max(t.ts) AS last_ts,
         arg_max(t.event_id, (t.ts, t.event_id)) AS last_id
  FROM c JOIN t ON t.session_id = c.session_id AND t.cart_no = c.cart_no
    AND (t.ts < c.ts OR (t.ts = c.ts AND t.event_id < c.event_id))
  GROUP BY c.event_id, t.track_id),
b AS (SELECT event_id, list(track_id ORDER BY last_ts, last_id) AS track_ids
      FROM p WHERE n % 2 = 1 GROUP BY event_id)
SELECT c.event_id, c.session_id, c.cart_no, c.action, c.ts,
       coalesce(b.track_ids, CAST([] AS BIGINT[])) AS track_ids
FROM c LEFT JOIN b USING (event_id)
"""

POPULAR_TRACKS_SQL = """
WITH t AS (SELECT DISTINCT event_id, track_id FROM shop_event WHERE action = 'toggle' AND track_id IS NOT NULL),
c AS (SELECT track_id, count(*) AS n FROM t GROUP BY track_id)
SELECT track_id, CAST(n AS DOUBLE) AS est FROM c WHERE n >= 0.01 * (SELECT count(*) FROM t)
"""

ABANDONED_CARTS_SQL = (
    "WITH s AS ("
    + CART_SEGMENTS_SQL
    + "), k AS ("
    + CART_CONTENTS_SQL
    + """),
e AS (SELECT DISTINCT * FROM shop_event),
c AS (SELECT s.session_id, s.cart_no, count(*) FILTER (WHERE action = 'checkout_failed') AS failed_checkouts, max(ts) AS last_at
      FROM s JOIN e USING (event_id) GROUP BY ALL HAVING count(*) FILTER (WHERE action = 'checkout_ok') = 0)
SELECT session_id, cart_no, count(*) AS tracks, CAST(coalesce(sum(unit_price), 0) AS DECIMAL(38, 2)) AS value,
       count(*) - count(unit_price) AS unpriced, failed_checkouts, last_at
FROM k JOIN c USING (session_id, cart_no) LEFT JOIN track USING (track_id) GROUP BY ALL
"""
)

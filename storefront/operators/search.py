"""Catalog search and search-log reports.

A search matches '%' + query + '%' case-insensitively against a track's name,
its artist's name and its genre's name over the searchable catalog (inner
joins); album titles are not searched and a track is returned once.

Running every typed query against the whole catalog at once (``search_batch``)
would be a nested loop of queries x tracks if expressed as a join on LIKE. Both
sides grow with the data, so instead each query is reduced to one short
substring that every match must contain (the rarest 1-, 2- or 3-gram of its
longest literal run), the catalog is indexed by its grams, candidates come from
an equi-join on the gram, and the exact LIKE rule then decides. Queries with no
literal character at all ('', '%', '_', ...) only constrain the length of the
text and are answered by an equi-join on that length. The result is exact. Both
sides of the join stay distributed; only counts per gram are sent whole.

Queries whose literal runs are no longer than a gram have the most frequent grams,
and would have most of the catalog shuffled under them. A fixed number of these
short queries is sent to the tracks instead.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefront.functions.rows import distinct_by_key
from storefront.functions.timelines import latest_before
from storefront.functions.text import (
    is_blank,
    matches_ignoring_case,
    strip_unicode_space,
    substring_pattern,
)
from storefront.operators.catalog import TRACK_COLUMNS, catalog_page, enrich_tracks
from storefront.session import materialize

# Characters with the Unicode White_Space property; a query made only of these
# is blank and browses the catalog instead of searching it.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Longest gram that tracks are filed under, and how many numbers stand for grams.
GRAM = 3
GRAM_KEYS = 1 << 17

# Stands between the texts of a track where they are searched together.
BORDER = "\n"

# Tracks, all or those of one key, that are compared with queries in one place.
SHARE = 10_000

# Most short queries that are sent to all tracks, and the longest pattern sent; the others meet them by key.
SENT_QUERIES = 10_000
SENT_LENGTH = 30

SEARCHED_FIELDS = ("name", "artist", "genre")


def _matches_any(pattern: Column) -> Column:
    return (
        matches_ignoring_case(F.col("name"), pattern)
        | matches_ignoring_case(F.col("artist"), pattern)
        | matches_ignoring_case(F.col("genre"), pattern)
    )


def search_tracks(catalog: DataFrame, query: str) -> DataFrame:
    """Tracks of the searchable catalog whose name, artist or genre contains query."""
    pattern = substring_pattern(F.lit(query))
    return catalog.where(_matches_any(pattern)).select(*TRACK_COLUMNS)


def query_is_blank(query: str | None) -> bool:
    return query is None or all(ch in WHITE_SPACE for ch in query)


def search_or_browse(
    track: DataFrame,
    album: DataFrame,
    artist: DataFrame,
    genre: DataFrame,
    catalog: DataFrame,
    query: str,
) -> DataFrame:
    """The track page's box: a blank query lists the first page, anything else searches.

    The choice is made when the plan is built; the query is used untrimmed.
    """
    if query_is_blank(query):
        return catalog_page(track, album, artist, genre)
    found = search_tracks(catalog, query).select("track_id")
    return enrich_tracks(track.join(found, "track_id", "left_semi"), album, artist, genre)


def typed_searches(shop_event: DataFrame) -> DataFrame:
    """Search events: event_id, session_id and the query exactly as typed.

    Redelivered rows are identical copies, so they may remain here: every
    consumer counts distinct event ids or distinct query texts.
    """
    return shop_event.where((F.col("action") == "search") & F.col("query").isNotNull()).select(
        "event_id", "session_id", "query"
    )


def _literal_runs(pattern: Column) -> Column:
    """Literal runs of a LIKE pattern, unescaped and lower-cased."""
    runs = F.regexp_extract_all(F.lower(pattern), F.lit(r"(?:\\[%_\\]|[^%_\\])+"), 0)
    return F.transform(runs, lambda run: F.regexp_replace(run, r"\\(.)", "$1"))


def _is_plain(pattern: Column, runs: Column) -> Column:
    """True when the pattern is '%' + one literal run + '%' with no other wildcard or border."""
    wildcards = F.regexp_replace(pattern, r"(?s)\\.|[^%_]", "")
    return (F.size(runs) == 1) & (wildcards == "%%") & ~F.contains(pattern, F.lit(BORDER))


def _longest(runs: Column) -> Column:
    by_length = F.array_sort(
        F.transform(runs, lambda r: F.struct(F.length(r).alias("n"), r.alias("run"))),
        lambda a, b: F.when(a["n"] > b["n"], -1).when(a["n"] < b["n"], 1).otherwise(0),
    )
    return F.get(by_length, F.lit(0))["run"]


def _grams(text: Column, size: Column) -> Column:
    """All substrings of the given size, in order (empty when text is shorter)."""
    count = F.length(text) - size + 1
    starts = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda s: F.substring(text, s, size))


def _track_texts(catalog: DataFrame) -> DataFrame:
    """One row per track: its searched texts, lower-cased, and the length of the longest."""
    fields = F.filter(F.array(*[F.lower(F.col(c)) for c in SEARCHED_FIELDS]), lambda text: text.isNotNull())
    texts = F.array_distinct(F.flatten(F.collect_list(fields))).alias("texts")
    longest = F.array_max(F.transform("texts", lambda text: F.length(text)))
    return catalog.groupBy("track_id").agg(texts).where(F.size("texts") > 0).withColumn("longest", longest)


def _gram_keys(text: Column, size: Column) -> Column:
    """Numbers from 0 to GRAM_KEYS - 1 for the substrings of the given size. Two grams may
    get the same number, which only costs comparisons."""
    return F.transform(_grams(text, size), lambda gram: F.pmod(F.xxhash64(gram), F.lit(GRAM_KEYS)).cast("int"))


def _length_key(length: Column) -> Column:
    """Lengths are filed beside the grams, as negative numbers."""
    return (-length - 1).cast("int")


def _text_keys(texts: DataFrame) -> DataFrame:
    """(key, track_id, texts, text_keys) for every 1- to GRAM-long substring of a track's texts and
    for the longest text's length, once per track; text_keys are the keys of each text."""
    sizes = F.array(*[F.lit(k) for k in range(1, GRAM + 1)])
    text_keys = F.transform("texts", lambda text: F.flatten(F.transform(sizes, lambda k: _gram_keys(text, k))))
    keys = F.array_distinct(F.concat(F.flatten("text_keys"), F.array(_length_key(F.col("longest")))))
    filed = texts.withColumn("text_keys", text_keys)
    return filed.select("track_id", "texts", "text_keys", F.explode(keys).alias("key"))


def _texts_of_key() -> Column:
    """The texts of a filed track that have its key. No other can match a query of that key."""
    return F.filter("texts", lambda text, i: F.array_contains(F.get("text_keys", i), F.col("key")))


def _parsed(queries: DataFrame) -> DataFrame:
    """The rows of queries with the LIKE pattern, its literal runs, and whether it is plain."""
    return (
        queries.withColumn("pattern", substring_pattern(F.col("query")))
        .withColumn("runs", _literal_runs(F.col("pattern")))
        .withColumn("plain", _is_plain(F.col("pattern"), F.col("runs")))
    )


def _query_keys(parsed: DataFrame, filed: DataFrame) -> DataFrame:
    """The keys of filed (key, tracks) under which all tracks of a query are found.

    A query with a literal run has one: the rarest gram of its longest run. A query without
    matches the tracks with a text of at least as many characters as it has '_', so it has
    one key for each such length.
    """
    longest = _longest(F.col("runs"))
    grams = F.array_distinct(_gram_keys(longest, F.least(F.length(longest), F.lit(GRAM))))
    rarest = (
        parsed.where(F.size("runs") > 0)
        .select("query", F.explode(grams).alias("key"))
        .join(F.broadcast(filed), "key", "left")
        .withColumn("tracks", F.coalesce("tracks", F.lit(0)))
        .groupBy("query")
        .agg(F.min_by("key", "tracks").alias("key"), F.min("tracks").alias("tracks"))
        .where("tracks > 0")
    )
    needed = F.length("pattern") - F.length(F.regexp_replace("pattern", "_", ""))
    lengths = filed.where("key < 0")
    wild = parsed.where(F.size("runs") == 0).select("query", needed.alias("needed"))
    by_length = wild.join(F.broadcast(lengths), F.col("key") <= _length_key(F.col("needed")))
    return rarest.unionByName(by_length.select("query", "key", "tracks"))


def _short_queries(parsed: DataFrame, filed: DataFrame, most: int) -> DataFrame:
    """The rows of parsed, with their key, of queries whose longest literal run is one gram: at
    most the given number, those of the most frequent grams."""
    longest = _longest(F.col("runs"))
    key = F.get(_gram_keys(longest, F.length(longest)), F.lit(0))
    short = parsed.where((F.length(longest) <= GRAM) & (F.length("pattern") <= SENT_LENGTH)).withColumn("key", key)
    return short.join(F.broadcast(filed), "key").orderBy(F.desc("tracks"), "query").limit(most).drop("tracks")


def search_batch(
    catalog: DataFrame, queries: DataFrame, share: int = SHARE, sent_queries: int = SENT_QUERIES
) -> DataFrame:
    """Every distinct query with every track search_tracks returns for it.

    queries holds a column 'query' (texts exactly as typed; repeats allowed).
    Tracks and queries meet on a key and the exact rule decides there. A query finds each
    track under one key only, so no pair is made twice. The tracks of a frequent key are
    dealt to shares of about the given size, and its queries visit every share. Up to
    sent_queries short queries are compared where the tracks are instead.
    """
    distinct_queries = queries.select("query").where(F.col("query").isNotNull()).distinct()
    # Both the catalog texts and the query list feed several branches: write them once.
    parsed = materialize(_parsed(distinct_queries), "search-queries")
    texts = materialize(_track_texts(catalog), "search-texts")
    # At most GRAM_KEYS rows and one for each length, however large the catalog is.
    filed = materialize(_text_keys(texts).groupBy("key").agg(F.count(F.lit(1)).alias("tracks")), "search-keys")
    # The texts are small for the work they make, so Spark alone would leave it to a few tasks.
    keys = _text_keys(texts.repartition(max(1, math.ceil(texts.count() / share)), "track_id"))

    short = materialize(_short_queries(parsed, filed, sent_queries), "short-queries")
    longer = parsed.join(F.broadcast(short.select("query")), "query", "left_anti")

    shares = F.ceil(F.col("tracks") / share).cast("int").alias("shares")
    asked = materialize(_query_keys(longer, filed).select("query", "key", shares), "query-keys")
    wanted = asked.select("key", "shares").distinct()
    first, last = F.get("runs", F.lit(0)), F.get("runs", F.size("runs") - 1)
    rule = ["query", "key", "pattern", "plain", first.alias("first_run"), last.alias("last_run")]
    # Parsing the queries again is cheaper than joining them with their parsed form.
    visits = _parsed(asked).select(*rule, F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    dealt = keys.join(F.broadcast(wanted), "key").select(
        "key", F.pmod(F.xxhash64("track_id"), "shares").cast("int").alias("share"), "track_id", _texts_of_key().alias("texts")
    )
    # A text that matches holds every literal run of its query. That decides a plain query (one
    # literal between the two wrapping '%') for all texts of a track at once, as it can't reach
    # over the border between two. Patterns with inner wildcards need LIKE as well, whose
    # pattern differs per row and is compiled per row.
    text = F.array_join("texts", BORDER)
    matches = (
        F.when(F.col("key") < 0, True)
        .when(~F.contains(text, F.col("first_run")), False)
        .when(F.col("plain"), True)
        .when(~F.contains(text, F.col("last_run")), False)
        .otherwise(F.exists("texts", lambda text: F.like(text, F.lower(F.col("pattern")))))
    )
    # Spark takes a table of keys for as small as the texts it is made from and would send it
    # whole to every executor; a sort-merge join keeps it distributed. So it does for the queries,
    # whose written file is far smaller than their rows.
    met = dealt.hint("merge").join(visits.hint("merge"), ["key", "share"])
    met_at_tracks = keys.join(F.broadcast(short.select(*rule)), "key")
    return met.where(matches).select("query", "track_id").unionByName(
        met_at_tracks.where(matches).select("query", "track_id")
    )


def without_results(catalog: DataFrame, queries: DataFrame) -> DataFrame:
    """The rows of queries, one for each text in the column 'query', whose text finds no track.

    Both sides of the join grow with the searches, so neither is sent whole to the executors.
    """
    found = search_batch(catalog, queries).select("query").distinct()
    return queries.join(found.hint("merge"), "query", "left_anti")


def search_zero_results(catalog: DataFrame, shop_event: DataFrame) -> DataFrame:
    """Typed queries that found no track, with their search and session counts."""
    # Counted first, so that a frequent query is one row where it meets its results.
    counted = typed_searches(shop_event).groupBy("query").agg(
        F.countDistinct("event_id").alias("searches"),
        F.countDistinct("session_id").alias("sessions"),
    )
    return without_results(catalog, materialize(counted, "counted-queries"))


def search_term(query: Column) -> Column:
    """A query as a search term: trimmed and lower-cased."""
    return F.lower(strip_unicode_space(query))


def search_terms(shop_event: DataFrame) -> DataFrame:
    """(event_id, term, query) of each search, without those whose term is empty."""
    searches = distinct_by_key(typed_searches(shop_event), "event_id")
    return searches.select("event_id", search_term(F.col("query")).alias("term"), "query").where(F.length("term") > 0)


def search_click_through(catalog: DataFrame, shop_event: DataFrame) -> DataFrame:
    """Per search term: its searches, those followed by a click on a track they found, and the rate.

    A click belongs to the latest search of its session before it, whatever lies between.
    Only clicked tracks are compared with the query, not the whole catalog.
    """
    events = distinct_by_key(shop_event.where(F.col("action").isin("search", "toggle")), "event_id")
    searched = F.when(F.col("action") == "search", F.struct("event_id", "query"))
    followed = latest_before(events, ["session_id"], ["ts", "event_id"], searched, "search")
    clicks = (
        followed.where((F.col("action") == "toggle") & F.col("track_id").isNotNull() & F.col("search.query").isNotNull())
        .select(F.col("search.event_id").alias("event_id"), F.col("search.query").alias("query"), "track_id")
        .distinct()
    )
    found = _matches_any(substring_pattern(F.col("query")))
    hits = clicks.join(catalog, "track_id").where(found).select("event_id").distinct()
    return (
        search_terms(shop_event)
        .join(hits.withColumn("_hit", F.lit(1)), "event_id", "left")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("searches"), F.count("_hit").alias("hits"))
        .withColumn("rate", F.col("hits") / F.col("searches"))
    )


def search_terms_top(shop_event: DataFrame, top: int = 20) -> DataFrame:
    """The top most frequent search terms: trimmed, lower-cased, empty ones dropped."""
    terms = search_terms(shop_event).select("term")
    counted = terms.groupBy("term").agg(F.count(F.lit(1)).alias("searches"))
    best = counted.orderBy(F.desc("searches"), F.asc("term")).limit(top)
    order = Window.orderBy(F.desc("searches"), F.asc("term"))
    return best.select(F.row_number().over(order).cast("int").alias("rank"), "term", "searches")


def blank_query(query: Column) -> Column:
    """Column form of the blank test, for queries held in a table."""
    return is_blank(query)


# Expected-result SQL (DuckDB). The pattern rewrite mirrors substring_pattern.
PATTERN_SQL = r"regexp_replace('%' || {q} || '%', '(\\[%_\\])|\\(.)', '\1\2', 'gs')"

SEARCH_TRACKS_SQL = (
    """
WITH c AS (
  SELECT t.track_id, t.name, t.album_id, t.genre_id, t.unit_price,
         ar.name AS artist, g.name AS genre
  FROM track t
  JOIN album al ON al.album_id = t.album_id
  JOIN artist ar ON ar.artist_id = al.artist_id
  JOIN genre g ON g.genre_id = t.genre_id),
p AS (SELECT lower("""
    + PATTERN_SQL
    + r""") AS pat FROM (SELECT {q_literal} AS q) x)
SELECT track_id, name, album_id, genre_id, unit_price FROM c, p
WHERE lower(c.name) LIKE p.pat ESCAPE '\'
   OR lower(c.artist) LIKE p.pat ESCAPE '\'
   OR lower(c.genre) LIKE p.pat ESCAPE '\'
"""
)

SEARCH_BATCH_SQL = (
    """
WITH c AS (
  SELECT t.track_id, lower(t.name) AS name, lower(ar.name) AS artist, lower(g.name) AS genre
  FROM track t
  JOIN album al ON al.album_id = t.album_id
  JOIN artist ar ON ar.artist_id = al.artist_id
  JOIN genre g ON g.genre_id = t.genre_id),
q AS (
  SELECT query, lower("""
    + PATTERN_SQL.format(q="query")
    + r""") AS pat
  FROM (SELECT DISTINCT query FROM shop_event WHERE action = 'search' AND query IS NOT NULL))
SELECT q.query, c.track_id FROM q, c
WHERE c.name LIKE q.pat ESCAPE '\' OR c.artist LIKE q.pat ESCAPE '\' OR c.genre LIKE q.pat ESCAPE '\'
"""
)

SEARCH_ZERO_RESULTS_SQL = (
    """
WITH e AS (SELECT DISTINCT * FROM shop_event),
s AS (SELECT event_id, session_id, query FROM e WHERE action = 'search' AND query IS NOT NULL),
hits AS (SELECT DISTINCT query FROM ("""
    + SEARCH_BATCH_SQL
    + """))
SELECT query, count(DISTINCT event_id) AS searches, count(DISTINCT session_id) AS sessions
FROM s WHERE query NOT IN (SELECT query FROM hits)
GROUP BY query
"""
)

SEARCH_CLICK_THROUGH_SQL = (
    r"""
WITH e AS (SELECT DISTINCT * FROM shop_event),
f AS (SELECT query, track_id FROM ("""
    + SEARCH_BATCH_SQL
    + r""")),
s AS (SELECT event_id, session_id, ts, query,
             lead(ts) OVER w AS next_ts, lead(event_id) OVER w AS next_id
      FROM e WHERE action = 'search' WINDOW w AS (PARTITION BY session_id ORDER BY ts, event_id)),
h AS (SELECT DISTINCT s.event_id FROM s JOIN e c ON c.session_id = s.session_id AND c.action = 'toggle'
        AND (c.ts, c.event_id) > (s.ts, s.event_id)
        AND (s.next_ts IS NULL OR (c.ts, c.event_id) < (s.next_ts, s.next_id))
      JOIN f ON f.query = s.query AND f.track_id = c.track_id),
t AS (SELECT event_id, lower(regexp_replace(query, '^[\s\x{85}\pZ]+|[\s\x{85}\pZ]+$', '', 'g')) AS term
      FROM s WHERE query IS NOT NULL)
SELECT term, count(*) AS searches, count(h.event_id) AS hits, count(h.event_id) / count(*) AS rate
FROM t LEFT JOIN h USING (event_id) WHERE length(term) > 0 GROUP BY term
"""
)

SEARCH_TERMS_TOP_SQL = r"""
WITH e AS (SELECT DISTINCT * FROM shop_event),
t AS (
  SELECT lower(regexp_replace(query, '^[\s\x{85}\pZ]+|[\s\x{85}\pZ]+$', '', 'g')) AS term
  FROM e WHERE action = 'search' AND query IS NOT NULL),
c AS (SELECT term, count(*) AS searches FROM t WHERE length(term) > 0 GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY searches DESC, term) AS INTEGER) AS rank, term, searches
FROM c ORDER BY searches DESC, term LIMIT 20
"""

SEARCH_OR_BROWSE_SQL = """
SELECT t.track_id, t.name, CAST(t.unit_price AS DOUBLE) AS unit_price,
       al.title AS album, ar.name AS artist, g.name AS genre
FROM track t
LEFT JOIN album al ON al.album_id = t.album_id
LEFT JOIN artist ar ON ar.artist_id = al.artist_id
LEFT JOIN genre g ON g.genre_id = t.genre_id
WHERE t.track_id IN (SELECT track_id FROM ({search}))
"""

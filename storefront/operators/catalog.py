"""Catalog reads: enrich, page and look up tracks and customers.

Listing keeps every track and fills missing album, artist or genre names with
null (left joins); the searchable catalog drops tracks with a missing link
(inner joins). Genre is a fixed list of a few dozen names and is broadcast;
album and artist grow with the catalog, so Spark chooses their join strategy
from their measured size (broadcast under the threshold, sort-merge above, and
adaptive execution revises it at run time).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.functions.text import join_present

TRACK_COLUMNS = ["track_id", "name", "album_id", "genre_id", "unit_price"]
ENRICHED_COLUMNS = ["track_id", "name", "unit_price", "album", "artist", "genre"]
INNER_COLUMNS = TRACK_COLUMNS + ["album", "artist_id", "artist", "genre"]

# Page size of the track listing when none is asked for.
DEFAULT_PAGE = 50


def _albums(album: DataFrame) -> DataFrame:
    return album.select(
        "album_id", F.col("title").alias("album"), F.col("artist_id").alias("album_artist_id")
    )


def _artists(artist: DataFrame) -> DataFrame:
    return artist.select(F.col("artist_id").alias("album_artist_id"), F.col("name").alias("artist"))


def _genres(genre: DataFrame) -> DataFrame:
    # The genre list is fixed and small; broadcasting it never grows with the data.
    return F.broadcast(genre.select("genre_id", F.col("name").alias("genre")))


def enrich_tracks(track: DataFrame, album: DataFrame, artist: DataFrame, genre: DataFrame) -> DataFrame:
    """Each track with album title, artist name and genre name; missing links give null."""
    return (
        track.join(_albums(album), "album_id", "left")
        .join(_artists(artist), "album_artist_id", "left")
        .join(_genres(genre), "genre_id", "left")
        .select(
            "track_id",
            "name",
            F.col("unit_price").cast("double").alias("unit_price"),
            "album",
            "artist",
            "genre",
        )
    )


def catalog_enriched(track: DataFrame, album: DataFrame, artist: DataFrame, genre: DataFrame) -> DataFrame:
    """Every track as the listing shows it: id, name, price as a double, album, artist, genre."""
    return enrich_tracks(track, album, artist, genre)


def catalog_inner(track: DataFrame, album: DataFrame, artist: DataFrame, genre: DataFrame) -> DataFrame:
    """The searchable catalog: tracks whose album, the album's artist and genre all exist."""
    return (
        track.join(_albums(album), "album_id", "inner")
        .join(_artists(artist), "album_artist_id", "inner")
        .join(_genres(genre), "genre_id", "inner")
        .select(*TRACK_COLUMNS, "album", F.col("album_artist_id").alias("artist_id"), "artist", "genre")
    )


def tracks_page(track: DataFrame, skip: int = 0, limit: int = DEFAULT_PAGE) -> DataFrame:
    """Raw track rows ranked skip+1 .. skip+limit by ascending track_id."""
    return track.select(*TRACK_COLUMNS).orderBy("track_id").offset(skip).limit(limit)


def catalog_page(
    track: DataFrame,
    album: DataFrame,
    artist: DataFrame,
    genre: DataFrame,
    limit: int = DEFAULT_PAGE,
    offset: int = 0,
) -> DataFrame:
    """One page of the enriched listing. The page is cut before the joins, so only
    limit rows are enriched however large the catalog is."""
    page = track.orderBy("track_id").offset(offset).limit(limit)
    return enrich_tracks(page, album, artist, genre).orderBy("track_id")


def track_by_id(track: DataFrame, track_id: int) -> DataFrame:
    """The track with that key, or no row. The filter reaches the Parquet scan."""
    return track.where(F.col("track_id") == F.lit(track_id)).select(*TRACK_COLUMNS)


def tracks_in(track: DataFrame, ids: Sequence[int | None] | DataFrame) -> DataFrame:
    """Tracks whose id occurs in ids, each once; null ids match nothing.

    A Python list becomes an IN filter pushed to the scan; a DataFrame of ids
    (column track_id) becomes a left-semi join, which never repeats a track.
    """
    if isinstance(ids, DataFrame):
        wanted = ids.select("track_id").where(F.col("track_id").isNotNull())
        return track.join(wanted, "track_id", "left_semi").select(*TRACK_COLUMNS)
    present = sorted({i for i in ids if i is not None})
    if not present:
        return track.where(F.lit(False)).select(*TRACK_COLUMNS)
    return track.where(F.col("track_id").isin(present)).select(*TRACK_COLUMNS)


def customers_list(shopper: DataFrame) -> DataFrame:
    """Every customer with the checkout page's label 'first last — email'."""
    def part(name: str) -> F.Column:
        return F.coalesce(F.col(name), F.lit(""))

    label = F.concat(part("first_name"), F.lit(" "), part("last_name"), F.lit(" — "), part("email"))
    return shopper.select("customer_id", "first_name", "last_name", "email", label.alias("label"))


def customer_by_id(shopper: DataFrame, customer_id: int) -> DataFrame:
    """The customer with that key, or no row."""
    return shopper.where(F.col("customer_id") == F.lit(customer_id)).select(
        "customer_id", "first_name", "last_name", "email"
    )


def full_name(first: str = "first_name", last: str = "last_name") -> F.Column:
    """First name, one space, last name; a null part is left out with its space."""
    return join_present(" ", F.col(first), F.col(last))


# Expected-result SQL (DuckDB) over views named like the tables.
CATALOG_ENRICHED_SQL = """
SELECT t.track_id, t.name, CAST(t.unit_price AS DOUBLE) AS unit_price,
       al.title AS album, ar.name AS artist, g.name AS genre
FROM track t
LEFT JOIN album al ON al.album_id = t.album_id
LEFT JOIN artist ar ON ar.artist_id = al.artist_id
LEFT JOIN genre g ON g.genre_id = t.genre_id
"""

CATALOG_INNER_SQL = """
SELECT t.track_id, t.name, t.album_id, t.genre_id, t.unit_price,
       al.title AS album, al.artist_id, ar.name AS artist, g.name AS genre
FROM track t
JOIN album al ON al.album_id = t.album_id
JOIN artist ar ON ar.artist_id = al.artist_id
JOIN genre g ON g.genre_id = t.genre_id
"""

TRACKS_PAGE_SQL = """
SELECT track_id, name, album_id, genre_id, unit_price
FROM track ORDER BY track_id LIMIT {limit} OFFSET {skip}
"""

CATALOG_PAGE_SQL = """
SELECT * FROM ({enriched}) e
WHERE track_id IN (SELECT track_id FROM track ORDER BY track_id LIMIT {limit} OFFSET {offset})
"""

TRACK_BY_ID_SQL = """
SELECT track_id, name, album_id, genre_id, unit_price FROM track WHERE track_id = {track_id}
"""

TRACKS_IN_SQL = """
SELECT track_id, name, album_id, genre_id, unit_price FROM track WHERE track_id IN ({ids})
"""

CUSTOMERS_LIST_SQL = """
SELECT customer_id, first_name, last_name, email,
       coalesce(first_name, '') || ' ' || coalesce(last_name, '') || ' — ' || coalesce(email, '') AS label
FROM shopper
"""

CUSTOMER_BY_ID_SQL = """
SELECT customer_id, first_name, last_name, email FROM shopper WHERE customer_id = {customer_id}
"""

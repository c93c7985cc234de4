"""Small shop tables built in memory for edge-case tests.

All names, addresses and hashes here are made up for the tests.
"""

import datetime
import re
from decimal import Decimal

from storefront import schemas

T0 = datetime.datetime(2024, 5, 1, 10, 0, 0)


def price(text):
    return None if text is None else Decimal(text)


def frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def catalog_tables(spark):
    artist = frame(spark, schemas.ARTIST, [(1, "Volt Parade"), (2, "Électra"), (3, None)])
    album = frame(
        spark,
        schemas.ALBUM,
        [(1, "Night Circuit", 1), (2, "Voltage", 2), (3, "Untitled", None), (4, "Nameless", 3)],
    )
    genre = frame(spark, schemas.GENRE, [(1, "Rock"), (2, "Jazz")])
    track = frame(
        spark,
        schemas.TRACK,
        [
            (1, "Thunder Hymn", 1, 1, price("0.99")),
            (2, "100% Blue", 2, 2, price("1.99")),
            (3, "Thunder Lane", None, 1, price("0.99")),
            (4, "No Artist", 3, 1, price("0.99")),
            (5, "No Genre", 1, None, price("0.99")),
            (6, "No Price", 1, 1, None),
            (7, "Rock_On", 4, 2, price("99999999.99")),
        ],
    )
    return track, album, artist, genre


def shoppers(spark):
    return frame(
        spark,
        schemas.SHOPPER,
        [
            (1, "Test", "Buyer", "buyer@example.com"),
            (2, None, "Solo", None),
            (3, "Ann", None, "ann@example.com"),
        ],
    )


def joined_by_merge(df, key):
    """True when the plan has a sort-merge join on the key, which sends neither side whole."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.search(rf"SortMergeJoin[^\n]*\[{key}#", plan) is not None


def sent_whole(df, key):
    """True when the plan, final once df was collected, sends one side of a join on the key to every executor."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.search(rf"BroadcastHashJoin \[{key}#", plan) is not None

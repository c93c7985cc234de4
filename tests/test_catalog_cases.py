from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storefront import schemas
from storefront.operators import catalog, search
from tests.shop_rows import T0, catalog_tables, frame, joined_by_merge, sent_whole, shoppers


@pytest.fixture(scope="module")
def shop(spark):
    track, album, artist, genre = catalog_tables(spark)
    inner = catalog.catalog_inner(track, album, artist, genre)
    return track, album, artist, genre, inner


def ids(df):
    return sorted(r["track_id"] for r in df.collect())


def test_listing_keeps_every_track_and_search_catalog_drops_missing_links(shop):
    track, album, artist, genre, inner = shop
    assert ids(catalog.catalog_enriched(track, album, artist, genre)) == [1, 2, 3, 4, 5, 6, 7]
    assert ids(inner) == [1, 2, 6, 7]


def test_listing_nulls_for_missing_links(shop):
    track, album, artist, genre, _ = shop
    rows = {r["track_id"]: r for r in catalog.catalog_enriched(track, album, artist, genre).collect()}
    assert rows[3]["album"] is None and rows[3]["artist"] is None
    assert rows[4]["album"] == "Untitled" and rows[4]["artist"] is None
    assert rows[5]["genre"] is None
    assert rows[6]["unit_price"] is None
    assert rows[1]["unit_price"] == pytest.approx(0.99)


@pytest.mark.parametrize(
    "query,expected",
    [
        ("Thunder", [1]),
        ("thunder", [1]),
        ("rock", [1, 6, 7]),
        ("night", []),
        ("él", [2]),
        ("elec", []),
        ("volt", [1, 6]),
        ("%", [1, 2, 6, 7]),
        ("_", [1, 2, 6, 7]),
        ("", [1, 2, 6, 7]),
        ("\\%", [2]),
        ("\\_", [7]),
        ("\\blue", [2]),
        ("Blue\\", []),
        ("xyzabc123", []),
    ],
)
def test_search_semantics(shop, query, expected):
    *_, inner = shop
    assert ids(search.search_tracks(inner, query)) == expected


def test_batch_search_equals_one_search_per_query(spark, shop):
    *_, inner = shop
    queries = ["Thunder", "rock", "él", "%", "_", "", "__", "_" * 13, "\\%", "\\_", "\\blue", "Blue\\",
               "o", "o_", "r%k", "Hymn", "HYMN", "zz", " ", "Rock_", "100%"]
    got = {(r["query"], r["track_id"]) for r in search.search_batch(
        inner, spark.createDataFrame([(q,) for q in queries + queries[:3]], "query string")
    ).collect()}
    want = {(q, t) for q in queries for t in ids(search.search_tracks(inner, q))}
    assert got == want


def test_search_batch_deals_frequent_keys_and_never_sends_them_whole(spark, shop):
    *_, inner = shop
    queries = ["o", "rock", "", "_", "r%k", "k\nr", "Hymn"]
    asked = spark.createDataFrame([(q,) for q in queries], "query string")
    twice = inner.unionByName(inner)
    found = search.search_batch(twice, asked, share=2)
    got = [(r["query"], r["track_id"]) for r in found.collect()]
    assert sorted(got) == sorted((q, t) for q in queries for t in ids(search.search_tracks(inner, q)))
    # The tables of this test would fit into a broadcast; the filed tracks must not be in one.
    assert joined_by_merge(found, "key")


@pytest.mark.parametrize("sent", [0, 3, 100])
def test_short_queries_find_the_same_tracks_wherever_they_are_compared(spark, shop, sent):
    *_, inner = shop
    queries = ["o", "O", "ro", "\\r\\o", "r%k", "k_o", "\\%", "", "%%", "rock", "qq", "r" + "%" * 40 + "k", None]
    asked = spark.createDataFrame([(q,) for q in queries + queries], "query string")
    found = search.search_batch(inner.unionByName(inner), asked, share=2, sent_queries=sent)
    got = [(r["query"], r["track_id"]) for r in found.collect()]
    assert sorted(got) == sorted((q, t) for q in queries if q is not None for t in ids(search.search_tracks(inner, q)))


def test_only_short_queries_of_frequent_substrings_are_sent_to_all_tracks(spark):
    typed = ["ab", "A_b", "b", "abcd", "", "zz", "a" + "%" * 40]
    parsed = search._parsed(spark.createDataFrame([(q,) for q in typed], "query string"))
    texts = spark.createDataFrame([(1, ["abcd"], 4), (2, ["xb"], 2)], "track_id bigint, texts array<string>, longest int")
    filed = search._text_keys(texts).groupBy("key").agg(F.count("key").alias("tracks"))
    assert [r["query"] for r in search._short_queries(parsed, filed, 9).collect()] == ["b", "A_b", "ab"]
    assert [r["query"] for r in search._short_queries(parsed, filed, 1).collect()] == ["b"]


def test_tracks_meet_queries_with_only_the_texts_that_have_the_key(spark):
    texts = spark.createDataFrame([(1, ["abc", "bcd", "x"], 3)], "track_id bigint, texts array<string>, longest int")
    filed = search._text_keys(texts).select("key", search._texts_of_key().alias("texts"))
    by_key = {r["key"]: r["texts"] for r in filed.collect()}
    assert len(by_key) == 11 and by_key[-4] == []
    assert sorted(map(tuple, by_key.values())) == sorted([()] + 3 * [("abc",)] + 3 * [("abc", "bcd")] + 3 * [("bcd",)] + [("x",)])


def test_searches_without_results_never_send_filed_tracks_whole(spark, shop):
    *_, inner = shop
    columns = schemas.SHOP_EVENT.fieldNames()
    typed = [
        tuple({"event_id": i, "session_id": i // 2, "ts": T0, "action": "search", "query": q}.get(c) for c in columns)
        for i, q in enumerate(["zzz", "zzz", "Hymn", "zzz", "hymm"])
    ]
    missed = search.search_zero_results(inner, frame(spark, schemas.SHOP_EVENT, typed))
    assert sorted(map(tuple, missed.collect())) == [("hymm", 1, 1), ("zzz", 3, 2)]
    assert joined_by_merge(missed, "key")


def test_typed_queries_are_never_sent_whole(spark, shop):
    *_, inner = shop
    columns = schemas.SHOP_EVENT.fieldNames()
    typed = frame(spark, schemas.SHOP_EVENT, [
        tuple({"event_id": i, "session_id": 1, "ts": T0, "action": "search", "query": q}.get(c) for c in columns)
        for i, q in enumerate(["zzz", "Hymn", "zzz"])
    ])
    found = search.search_batch(inner, search.typed_searches(typed))
    assert [tuple(r) for r in found.collect()] == [("Hymn", 1)]
    assert not sent_whole(found, "query")
    missed = search.search_zero_results(inner, typed)
    assert [tuple(r) for r in missed.collect()] == [("zzz", 2, 1)]
    assert not sent_whole(missed, "query")


def test_search_or_browse_blank_lists_first_page(shop):
    track, album, artist, genre, inner = shop
    browse = search.search_or_browse(track, album, artist, genre, inner, " \t")
    assert ids(browse) == [1, 2, 3, 4, 5, 6, 7]
    found = search.search_or_browse(track, album, artist, genre, inner, " thunder")
    assert ids(found) == []
    assert ids(search.search_or_browse(track, album, artist, genre, inner, "Hymn")) == [1]


def test_pages_and_lookups(spark, shop):
    track, album, artist, genre, _ = shop
    assert ids(catalog.tracks_page(track, skip=2, limit=3)) == [3, 4, 5]
    assert ids(catalog.tracks_page(track, skip=7)) == []
    assert ids(catalog.catalog_page(track, album, artist, genre, limit=2, offset=5)) == [6, 7]
    empty = frame(spark, schemas.TRACK, [])
    assert ids(catalog.tracks_page(empty)) == []
    row = catalog.track_by_id(track, 1).collect()
    assert len(row) == 1 and row[0]["unit_price"] == Decimal("0.99")
    assert catalog.track_by_id(track, 999).count() == 0
    assert ids(catalog.tracks_in(track, [1, 1, 999, None])) == [1]
    assert ids(catalog.tracks_in(track, [])) == []
    wanted = spark.createDataFrame([(2,), (2,), (None,)], "track_id bigint")
    assert ids(catalog.tracks_in(track, wanted)) == [2]


def test_customer_labels_and_lookup(spark):
    shop = shoppers(spark)
    labels = {r["customer_id"]: r["label"] for r in catalog.customers_list(shop).collect()}
    assert labels == {1: "Test Buyer — buyer@example.com", 2: " Solo — ", 3: "Ann  — ann@example.com"}
    assert catalog.customer_by_id(shop, 1).count() == 1
    assert catalog.customer_by_id(shop, 999).count() == 0


def test_plans_push_filters_and_prune_columns(spark, sf001):
    from storefront.sources.tables import ShopTables

    tables = ShopTables(spark, sf001)
    plan = catalog.track_by_id(tables.track, 7)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(track_id), EqualTo(track_id,7)]" in plan
    listing = catalog.catalog_enriched(tables.track, tables.album, tables.artist, tables.genre)
    text = listing._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<album_id:bigint,title:string,artist_id:bigint>" in text
    assert "CartesianProduct" not in text and "NestedLoop" not in text

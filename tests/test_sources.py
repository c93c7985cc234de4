import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from storefront import schemas
from storefront.sources import database
from storefront.sources import requests as request_checks
from storefront.sources.tables import SchemaMismatch, read_table, typed_load


def test_absent_tables_load_empty_and_wrong_types_fail(spark, scratch):
    pq.write_table(pa.table({"genre_id": pa.array([1, 2], pa.int32()), "name": ["a", "b"]}), f"{scratch}/genre.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "genre")
    pq.write_table(
        pa.table({"artist_id": pa.array([1, 1], pa.int64()), "name": ["x", "x"]}), f"{scratch}/artist.parquet"
    )
    with pytest.raises(SchemaMismatch):
        typed_load(spark, scratch)


def test_typed_load_counts_repeats_and_missing(spark, scratch):
    pq.write_table(
        pa.table({"artist_id": pa.array([1, 1], pa.int64()), "name": ["x", "x"]}), f"{scratch}/artist.parquet"
    )
    counts = {r["table_name"]: r["rows"] for r in typed_load(spark, scratch).collect()}
    assert counts["artist"] == 2 and counts["track"] == 0 and len(counts) == 8
    assert spark.table("artist").schema == schemas.ARTIST


def test_request_bodies_are_typed_laxly(spark):
    # Made-up request bodies for the test.
    bodies = spark.createDataFrame(
        [
            (1, '{"customer_id": 7, "track_ids": [1, 2]}'),
            (2, '{"customer_id": "7", "track_ids": ["3", 4.0]}'),
            (3, '{"customer_id": 7.5, "track_ids": [1]}'),
            (4, '{"track_ids": [1, null]}'),
            (5, "not json"),
            (6, '{"customer_id": 7, "track_ids": ["x"]}'),
        ],
        "request_id bigint, body string",
    )
    got = {r["request_id"]: r for r in request_checks.parse_purchase_bodies(bodies).collect()}
    assert (got[1]["customer_id"], list(got[1]["track_ids"]), got[1]["parse_error"]) == (7, [1, 2], False)
    assert (got[2]["customer_id"], list(got[2]["track_ids"]), got[2]["parse_error"]) == (7, [3, 4], False)
    assert got[3]["parse_error"] and got[5]["parse_error"] and got[6]["parse_error"]
    assert got[4]["customer_id"] is None and not got[4]["parse_error"]


def test_validation_and_quarantine(spark, scratch):
    import datetime

    t0 = datetime.datetime(2024, 1, 1)
    reqs = spark.createDataFrame(
        [(1, 1, [1], t0), (2, None, [1], t0), (3, 1, None, t0), (4, 1, [1, None], t0), (5, 1, [], t0), (5, 1, [], t0)],
        schemas.PURCHASE_REQUEST,
    )
    got = {r["request_id"]: tuple(r)[1:] for r in request_checks.purchase_request_validate(reqs).collect()}
    assert got == {
        1: (True, None, 1),
        2: (False, "missing_customer", 1),
        3: (False, "missing_tracks", None),
        4: (False, "null_track_id", 2),
        5: (True, None, 0),
    }
    request_checks.write_split_requests(reqs, f"{scratch}/valid", f"{scratch}/quarantine")
    assert spark.read.parquet(f"{scratch}/valid").count() == 2
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 3


def test_every_file_of_a_table_is_checked(spark, scratch):
    spark.createDataFrame([(1, "a")], "genre_id bigint, name string").write.parquet(f"{scratch}/genre.parquet")
    assert read_table(spark, scratch, "genre").count() == 1
    odd_part = spark.createDataFrame([(2, "b")], "genre_id int, name string")
    odd_part.write.mode("append").parquet(f"{scratch}/genre.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "genre")
    pq.write_table(pa.table({"artist_id": pa.array([1], pa.int64())}), f"{scratch}/artist.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "artist")


def test_rows_of_the_database_get_declared_names_and_types(spark):
    # A made-up account for the test.
    raw = spark.sql("SELECT 1 AS user_id, 'a@b.example' AS email, 'h' AS password, 'usuario' AS role, "
                    "timestamp_ntz'2024-01-01 00:00:00' AS created_at")
    assert database.typed_rows(raw, "account").schema.simpleString() == schemas.ACCOUNT.simpleString()

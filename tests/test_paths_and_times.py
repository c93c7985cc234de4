"""Path forms, tables stored as folders, and results that no session time zone may change."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storefront import jobs, schemas
from storefront.functions.email import email_is_valid
from storefront.functions.text import iso_timestamp
from storefront.operators.accounts import classify_access
from storefront.sources.tables import read_table


def test_every_path_form_reads_the_same_rows(spark, sf001):
    counts = {read_table(spark, f"{form}{sf001}", "shopper").count() for form in ("", "file:", "file://")}
    assert len(counts) == 1 and counts.pop() > 0


def test_missing_folder_is_an_error_and_missing_table_is_empty(spark, scratch):
    assert read_table(spark, scratch, "shopper").count() == 0
    with pytest.raises(FileNotFoundError):
        read_table(spark, f"{scratch}/nowhere", "shopper")


@pytest.mark.parametrize("job", [jobs.access_audit_stream, jobs.checkout_stream])
def test_streams_read_tables_stored_as_folders(spark, sf001, scratch, job):
    for name in ("auth_log", "account", "purchase_request", "shopper", "track", "invoice", "invoice_line"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(2).write.parquet(f"{scratch}/{name}.parquet")
    batch = {jobs.access_audit_stream: jobs.access_audit, jobs.checkout_stream: jobs.checkout_strict}[job]
    assert job(spark, scratch).count() == batch(spark, sf001).count() > 0


def test_line_ends_make_an_address_invalid(spark):
    rows = spark.createDataFrame([("a@example.com\n",), ("ab\n@example.com",), ("a@example.com",)], "email string")
    assert [r[0] for r in rows.select(email_is_valid(F.col("email"))).collect()] == [False, False, True]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_in_a_skipped_hour(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        early, late = dt.datetime(2024, 3, 10, 2, 30, 0, 120), dt.datetime(2024, 3, 10, 3, 10)
        times = spark.createDataFrame([(early,), (late,)], "t timestamp_ntz")
        assert [r[0] for r in times.select(iso_timestamp(F.col("t"))).collect()] == [
            "2024-03-10T02:30:00.000120", "2024-03-10T03:10:00"]
        log = spark.createDataFrame([(1, "/auth/me", "a@b.example", None, early, late)], schemas.AUTH_LOG)
        account = spark.createDataFrame([], schemas.ALL_TABLES["account"])
        assert classify_access(log, account).first()["outcome"] == "expired"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_no_profile_for_a_null_address(spark, sf001):
    assert jobs.user_profile(spark, sf001, None).count() == 0
    assert jobs.user_profile(spark, sf001).count() == 1

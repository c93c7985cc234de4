"""Streams over arriving files, stopped and restarted, end in the batch result."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from storefront import schemas
from storefront.operators import accounts, carts
from storefront.plans import checkout, registration
from storefront.sources.tables import ShopTables
from storefront.streaming import audit, carts as cart_streams, checkout as checkout_streams
from storefront.streaming import signups as signup_streams

PARTS = 4


def stage(src, dst, table, parts):
    """Copy the stored tables and split one log table into files in arrival order."""
    os.makedirs(dst, exist_ok=True)
    for name in schemas.STORED_TABLES:
        shutil.copy(f"{src}/{name}.parquet", f"{dst}/{name}.parquet")
    rows = pq.read_table(f"{src}/{table}.parquet")
    step = (rows.num_rows + PARTS - 1) // PARTS
    slices = [rows.slice(i * step, step) for i in range(PARTS)]
    for i in parts:
        pq.write_table(slices[i], f"{dst}/{table}-{i:03d}.parquet")
    return slices


def deliver(dst, table, slices, parts, suffix=""):
    for i in parts:
        pq.write_table(slices[i], f"{dst}/{table}-{i:03d}{suffix}.parquet")


def test_checkout_stream_restarts_without_rebilling(spark, sf001, scratch):
    folder = f"{scratch}/in"
    slices = stage(sf001, folder, "purchase_request", [0, 1])
    ledger, ckpt = f"{scratch}/ledger", f"{scratch}/ckpt"
    checkout_streams.checkout_stream(spark, folder, folder, ledger, ckpt, max_files_per_trigger=1)
    deliver(folder, "purchase_request", slices, [2, 3])
    deliver(folder, "purchase_request", slices, [0], suffix="-again")
    result = checkout_streams.checkout_stream(spark, folder, folder, ledger, ckpt, max_files_per_trigger=1)
    again = checkout_streams.checkout_stream(spark, folder, folder, ledger, ckpt, max_files_per_trigger=1)

    t = ShopTables(spark, sf001)
    batch = checkout.checkout_strict(t.purchase_request, t.shopper, t.track, t.invoice)
    cols = ["request_id", "status", "reason", "customer_id", "total", "line_count", "invoice_date"]
    got = sorted(map(tuple, result.select(*cols).collect()))
    assert got == sorted(map(tuple, batch.select(*cols).collect()))
    assert again.count() == result.count() == len(got)
    ids = [r["invoice_id"] for r in result.where("status = 'invoiced'").collect()]
    stored_max = t.invoice.agg(F.max("invoice_id")).collect()[0][0]
    assert len(ids) == len(set(ids)) and min(ids) > stored_max
    assert result.where("status = 'rejected' AND invoice_id IS NOT NULL").count() == 0


def test_signup_stream_ends_in_batch_outcomes(spark, sf001, scratch):
    folder = f"{scratch}/in"
    slices = stage(sf001, folder, "signup", [0, 1])
    store, ckpt = f"{scratch}/accounts", f"{scratch}/ckpt"
    signup_streams.signup_stream(spark, folder, folder, store, ckpt, max_files_per_trigger=1)
    deliver(folder, "signup", slices, [2, 3])
    deliver(folder, "signup", slices, [1], suffix="-again")
    result = signup_streams.signup_stream(spark, folder, folder, store, ckpt, max_files_per_trigger=1)

    t = ShopTables(spark, sf001)
    batch = registration.judge_signups(t.signup, t.account, registration.BOTH).results
    cols = ["request_id", "status", "reason", "email", "role"]
    assert sorted(map(tuple, result.select(*cols).collect())) == sorted(map(tuple, batch.select(*cols).collect()))
    ids = [r["user_id"] for r in result.where("status = 'created'").collect()]
    stored_max = t.account.agg(F.max("user_id")).collect()[0][0]
    assert len(ids) == len(set(ids)) and min(ids) > stored_max
    assert result.where("status = 'rejected' AND user_id IS NOT NULL").count() == 0


def test_access_audit_stream_matches_batch(spark, sf001, scratch):
    folder = f"{scratch}/in"
    slices = stage(sf001, folder, "auth_log", [0, 1, 2])
    out, ckpt = f"{scratch}/audit", f"{scratch}/ckpt"
    account = ShopTables(spark, sf001).account
    audit.access_audit_stream(spark, folder, account, out, ckpt, max_files_per_trigger=2)
    deliver(folder, "auth_log", slices, [3])
    deliver(folder, "auth_log", slices, [0], suffix="-again")
    result = audit.access_audit_stream(spark, folder, account, out, ckpt, max_files_per_trigger=2)
    t = ShopTables(spark, sf001)
    batch = accounts.access_audit(t.auth_log, t.account)
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, batch.collect()))


def test_cart_stream_places_late_clicks(spark, sf001, scratch):
    folder = f"{scratch}/in"
    slices = stage(sf001, folder, "shop_event", [0, 1])
    store, ckpt = f"{scratch}/carts", f"{scratch}/ckpt"
    cart_streams.cart_stream(spark, folder, store, ckpt, max_files_per_trigger=1)
    deliver(folder, "shop_event", slices, [2, 3])
    deliver(folder, "shop_event", slices, [2], suffix="-again")
    result = cart_streams.cart_stream(spark, folder, store, ckpt, max_files_per_trigger=1)
    batch = carts.cart_contents(ShopTables(spark, sf001).shop_event)
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, batch.collect()))


@pytest.mark.parametrize("table", ["purchase_request"])
def test_ledger_batch_replay_adds_nothing(spark, sf001, scratch, table):
    from storefront.sinks.ledger import LedgerStore

    t = ShopTables(spark, sf001)
    store = LedgerStore(spark, f"{scratch}/ledger", t.invoice, t.invoice_line)
    assert store.commit_checkout(t.purchase_request, t.shopper, t.track, 0)
    first = store.invoices().count()
    assert not store.commit_checkout(t.purchase_request, t.shopper, t.track, 0)
    assert store.commit_checkout(t.purchase_request, t.shopper, t.track, 1)
    assert store.invoices().count() == first
    lines = store.invoice_lines()
    assert lines.count() == t.invoice_line.count() + store.records().select(F.sum("line_count")).collect()[0][0]

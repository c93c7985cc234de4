import datetime
import json
from decimal import Decimal

import pytest

from storefront import schemas
from storefront.plans import checkout
from tests.shop_rows import T0, catalog_tables, frame, price, shoppers

LATE = datetime.datetime(2024, 5, 1, 10, 0, 0, 250000)

REQUESTS = [
    (1, 1, [1, 1, 2], T0),
    (2, 1, [1, 999], T0),
    (3, 1, [999], T0),
    (4, 1, [], T0),
    (5, 1, [1, 6], T0),
    (6, 1, [1, 7], T0),
    (7, 1, [1, None], T0),
    (8, 999, [999], T0),
    (9, None, [1], T0),
    (10, 2, None, T0),
    (11, 3, [2, 1], LATE),
    (1, 1, [1, 1, 2], T0),
]


@pytest.fixture(scope="module")
def shop(spark):
    track, *_ = catalog_tables(spark)
    invoice = frame(spark, schemas.INVOICE, [(10, 1, T0, price("1.00"))])
    lines = frame(spark, schemas.INVOICE_LINE, [(40, 10, 1, price("1.00"), 1)])
    requests = frame(spark, schemas.PURCHASE_REQUEST, REQUESTS)
    return requests, shoppers(spark), track, invoice, lines


def by_request(df):
    return {r["request_id"]: r for r in df.collect()}


def test_strict_rules(shop):
    requests, shopper, track, invoice, lines = shop
    got = by_request(checkout.run_checkout(requests, shopper, track, invoice, lines, checkout.STRICT).results)
    assert len(got) == 11
    assert (got[1]["status"], got[1]["total"], got[1]["line_count"]) == ("invoiced", Decimal("2.98"), 2)
    assert (got[2]["total"], got[2]["line_count"]) == (Decimal("0.99"), 1)
    reasons = {k: v["reason"] for k, v in got.items()}
    assert reasons[3] == reasons[4] == "tracks_not_found"
    assert reasons[5] == "null_price"
    assert reasons[6] == "total_overflow"
    assert reasons[7] == reasons[9] == reasons[10] == "malformed"
    assert reasons[8] == "customer_not_found"
    assert [got[k]["invoice_id"] for k in (1, 2, 11)] == [11, 12, 13]
    assert got[3]["invoice_id"] is None and got[3]["total"] is None
    assert got[11]["invoice_date"] == LATE


def test_lenient_rules(shop):
    requests, shopper, track, invoice, lines = shop
    got = by_request(checkout.run_checkout(requests, shopper, track, invoice, lines, checkout.LENIENT).results)
    assert (got[1]["total"], got[1]["line_count"]) == (Decimal("3.97"), 3)
    assert (got[3]["status"], got[3]["total"], got[3]["line_count"]) == ("invoiced", Decimal("0.00"), 0)
    assert (got[4]["status"], got[4]["total"]) == ("invoiced", Decimal("0.00"))
    assert got[5]["reason"] == "null_price" and got[6]["reason"] == "total_overflow"
    assert got[7]["reason"] == "malformed" and got[8]["reason"] == "customer_not_found"
    assert [got[k]["invoice_id"] for k in (1, 2, 3, 4, 11)] == [11, 12, 13, 14, 15]


def test_lines_continue_stored_keys_and_sum_to_totals(shop):
    requests, shopper, track, invoice, lines = shop
    strict = checkout.run_checkout(requests, shopper, track, invoice, lines, checkout.STRICT)
    rows = sorted((r["invoice_line_id"], r["invoice_id"], r["track_id"]) for r in strict.lines.collect())
    assert rows == [(41, 11, 1), (42, 11, 2), (43, 12, 1), (44, 13, 1), (45, 13, 2)]
    lenient = checkout.run_checkout(requests, shopper, track, invoice, lines, checkout.LENIENT)
    bag = sorted((r["invoice_line_id"], r["request_id"], r["position"], r["track_id"]) for r in lenient.lines.collect())
    assert bag == [(41, 1, 0, 1), (42, 1, 1, 1), (43, 1, 2, 2), (44, 2, 0, 1), (45, 11, 0, 2), (46, 11, 1, 1)]


def test_results_do_not_depend_on_partitioning(shop):
    requests, shopper, track, invoice, lines = shop
    base = sorted(map(tuple, checkout.checkout_strict(requests, shopper, track, invoice).collect()))
    for parts in (1, 3, 7):
        shuffled = requests.repartition(parts)
        assert sorted(map(tuple, checkout.checkout_strict(shuffled, shopper, track, invoice).collect())) == base


def test_reordering_or_repeating_a_basket_changes_nothing_in_strict(spark, shop):
    _, shopper, track, invoice, _ = shop
    a = frame(spark, schemas.PURCHASE_REQUEST, [(1, 1, [2, 1], T0)])
    b = frame(spark, schemas.PURCHASE_REQUEST, [(1, 1, [1, 2, 2, 1, 1], T0)])
    ra = checkout.checkout_strict(a, shopper, track, invoice).collect()
    rb = checkout.checkout_strict(b, shopper, track, invoice).collect()
    assert ra == rb


def test_empty_ledger_starts_at_one(spark, shop):
    requests, shopper, track, _, _ = shop
    empty = frame(spark, schemas.INVOICE, [])
    got = by_request(checkout.checkout_strict(requests, shopper, track, empty))
    assert [got[k]["invoice_id"] for k in (1, 2, 11)] == [1, 2, 3]


def test_receipts_and_json_keep_nulls(spark, shop, scratch):
    requests, shopper, track, invoice, lines = shop
    named = track.unionByName(frame(spark, schemas.TRACK, [(8, None, 1, 1, price("0.50"))]))
    reqs = requests.unionByName(frame(spark, schemas.PURCHASE_REQUEST, [(12, 2, [8, 2], T0)]))
    batch = checkout.run_checkout(reqs, shopper, named, invoice, lines, checkout.STRICT)
    receipts = {r["request_id"]: r for r in checkout.receipts(batch, shopper, named).collect()}
    assert receipts[1]["customer"] == "Test Buyer"
    assert receipts[1]["tracks"] == ["Thunder Hymn", "100% Blue"]
    assert receipts[1]["date"] == "2024-05-01T10:00:00"
    assert receipts[11]["customer"] == "Ann" and receipts[11]["date"] == "2024-05-01T10:00:00.250000"
    assert receipts[12]["customer"] == "Solo" and receipts[12]["tracks"] == ["100% Blue", None]
    as_json = checkout.receipts_json(checkout.receipts(batch, shopper, named))
    objects = {json.loads(r["json"])["invoice_id"]: json.loads(r["json"]) for r in as_json.collect()}
    twelve = [o for o in objects.values() if o["tracks"] == ["100% Blue", None]]
    assert len(twelve) == 1 and set(twelve[0]) == {"invoice_id", "customer", "tracks", "total", "date"}
    assert twelve[0]["total"] == pytest.approx(2.49)
    path = f"{scratch}/receipts"
    checkout.write_receipts_json(checkout.receipts(batch, shopper, named), path)
    written = [json.loads(x) for x in spark.read.text(path).toPandas()["value"]]
    assert len(written) == len(objects) and all("tracks" in o for o in written)


def test_mode_diff_law(spark, shop):
    requests, shopper, track, _, _ = shop
    diff = {r["request_id"] for r in checkout.checkout_mode_diff(requests, shopper, track).collect()}
    assert diff == {1, 3, 4}

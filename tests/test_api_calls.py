"""Posted calls on small tables: typing, replies, repeats. All bodies, addresses and passwords are made up."""

import datetime
import json
import re

import pytest
from pyspark.sql import functions as F

from storefront import jobs, schemas
from storefront.functions.ids import number_in_order
from storefront.functions.timelines import latest_before
from storefront.plans import api_calls
from storefront.sinks.ledger import LedgerStore
from storefront.sources.api_calls import FIELDS_BY_ROUTE, TYPED, type_calls, write_typed_calls
from storefront.sources.tables import ShopTables
from tests.shop_rows import T0, catalog_tables, frame, shoppers

BUY, JOIN, ADMIN, LOGIN = FIELDS_BY_ROUTE
PERSON = {"email": "new@example.com", "password": "secret-word"}


def at(seconds):
    return T0 + datetime.timedelta(seconds=seconds)


def calls(spark, rows):
    """Rows of (route, subject, body or what it holds, seconds); ids count from 1."""
    return frame(
        spark,
        schemas.API_CALL,
        [(i + 1, r, s, b if b is None or isinstance(b, str) else json.dumps(b), at(t)) for i, (r, s, b, t) in enumerate(rows)],
    )


BODIES = [
    (BUY, '{"customer_id": 1, "track_ids": [1, "2", 3.0, "+4"]}', [], (1, [1, 2, 3, 4])),
    (BUY, '{"track_ids": [],\n "customer_id": "-7", "other": {"customer_id": null}}', [], (-7, [])),
    (BUY, '{"customer_id": "x", "track_ids": 5, "customer_id": 1e2, "track_ids": [1]}', [], (100, [1])),
    (BUY, '{"customer_id": 1.5}', ["customer_id", "track_ids"], None),
    (BUY, '{"customer_id": true, "track_ids": [1, null]}', ["customer_id", "track_ids"], None),
    (BUY, '{"customer_id": 9223372036854775808, "track_ids": ["12.0"]}', ["customer_id", "track_ids"], None),
    (BUY, '{"customer_id": "9223372036854775807", "track_ids": [-0]}', [], (2**63 - 1, [0])),
    *[(BUY, '{"customer_id": 1, "track_ids": [1]}' + rest, ["body"], None) for rest in ("}", "]", "]}", " x", ",{}", "{}")],
    *[(BUY, body, ["body"], None) for body in (None, "", "null", "7", "[]", "[{}]", "{'customer_id': 1}", '{"customer_id": 1')],
    (BUY, "{}", ["customer_id", "track_ids"], None),
    (JOIN, '{"email": "a@Example.COM", "password": "\\ud83d\\ude00\\u00e9"}', [], ("a@example.com", 2, "usuario")),
    (JOIN, '{"email": "a@example.com", "password": "", "role": null}', [], ("a@example.com", 0, None)),
    (ADMIN, '{"email": "a@example", "password": 123456, "role": {"a": 1, "a": 2}}', ["email", "password", "role"], None),
    (LOGIN, '{"email": "a@example.com", "password": "abc", "role": 5}', [], ("a@example.com", 3, None)),
]


def test_bodies_are_typed_and_bad_fields_named(spark):
    rows = {r.call_id: r for r in type_calls(calls(spark, [(r, None, b, 0) for r, b, _, _ in BODIES])).collect()}
    for i, (route, body, bad, wanted) in enumerate(BODIES):
        row = rows[i + 1]
        assert (row.bad_fields, row.valid) == (bad, not bad), body
        shown = (row.customer_id, row.track_ids) if route == BUY else (row.email, row.password_length, row.role)
        assert shown == (wanted or (None,) * len(shown)), body


def _python_integer(value):
    if isinstance(value, str):
        value = int(value) if re.fullmatch(r"[+-]?[0-9]+", value) else None
    elif isinstance(value, float):
        value = int(value) if value == int(value) else None
    elif isinstance(value, bool) or not isinstance(value, int):
        value = None
    return value if value is not None and -(2**63) <= value < 2**63 else None


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_purchases_of_whole_tables_against_plain_python(spark, data_root, name):
    log = ShopTables(spark, f"{data_root}/{name}").api_call.where(F.col("route") == BUY)
    got = {r.call_id: r for r in type_calls(log).collect()}
    for call_id, body in log.select("call_id", "body").distinct().collect():
        try:
            fields = json.loads(body or "")
        except ValueError:
            fields = None
        if isinstance(fields, dict):
            customer, items = _python_integer(fields.get("customer_id")), fields.get("track_ids")
            items = [_python_integer(i) for i in items] if isinstance(items, list) else [None]
            bad = ["customer_id"] * (customer is None) + ["track_ids"] * (None in items)
        else:
            bad = ["body"]
        assert got[call_id].bad_fields == bad
        assert (got[call_id].customer_id, got[call_id].track_ids) == ((None, None) if bad else (customer, items))


def test_typed_tables_hold_no_password(spark, scratch):
    write_typed_calls(type_calls(calls(spark, [(r, None, b, 0) for r, b in ((JOIN, PERSON), (LOGIN, PERSON), (JOIN, '{"password": "secret-word"'), (BUY, "{}"))])), scratch)
    counts = {}
    for table in ("purchases", "signups", "logins", "quarantine"):
        stored = spark.read.parquet(f"{scratch}/{table}")
        counts[table] = stored.count()
        assert "secret-word" not in "".join(stored.select(F.to_json(F.struct("*"))).toPandas().iloc[:, 0])
    assert counts == {"purchases": 0, "signups": 1, "logins": 1, "quarantine": 2}


def test_replies_of_every_kind(spark):
    accounts = [(1, "boss@example.com", "h", "admin", T0), (2, "plain@example.com", "h", "editor", T0), (3, "boss@example.com", "h", None, T0)]
    account = frame(spark, schemas.ACCOUNT, accounts)
    boss, other = "boss@example.com", {"password": "x", "email": "other@example.com"}
    wanted = [
        (BUY, None, {"customer_id": 1, "track_ids": [1, 999]}, 200, None),
        (BUY, None, {"customer_id": 77, "track_ids": [1]}, 404, "Cliente no encontrado"),
        (BUY, None, {"customer_id": 1, "track_ids": [999]}, 404, "Canciones no encontradas"),
        (BUY, None, {"customer_id": 1, "track_ids": []}, 404, "Canciones no encontradas"),
        (BUY, None, {"customer_id": 1, "track_ids": [1, 6]}, 500, None),
        (BUY, None, {"customer_id": 1, "track_ids": [1, 7]}, 500, None),
        (BUY, None, {"customer_id": 1}, 422, None),
        (ADMIN, boss, PERSON | {"role": None}, 200, "Usuario 'None' creado"),
        (JOIN, "ignored", PERSON, 400, "Email ya registrado"),
        (JOIN, None, other | {"role": 5}, 422, None),
        (JOIN, None, other | {"role": "admin"}, 200, "Usuario creado"),
        (ADMIN, boss, {"email": "third@example.com", "password": "x", "role": "r" * 21}, 500, None),
        (ADMIN, boss, {"email": "fourth@example.com", "password": "x"}, 200, "Usuario 'usuario' creado"),
        (ADMIN, boss, "no json", 422, None),
        (ADMIN, None, "no json", 401, "Token inválido"),
        (ADMIN, "", PERSON, 401, "Token inválido"),
        (ADMIN, "Boss@example.com", "no json", 401, "Usuario no encontrado"),
        (ADMIN, "plain@example.com", PERSON, 403, "Se requiere rol admin"),
        (LOGIN, None, PERSON, None, None),
    ]
    log = calls(spark, [(route, subject, body, i) for i, (route, subject, body, *_) in enumerate(wanted)])
    track, *_ = catalog_tables(spark)
    got = {r.call_id: (r.status, r.message) for r in api_calls.api_replies(log.union(log), shoppers(spark), track, account).collect()}
    assert got == {i + 1: tuple(reply) for i, (*_, status, message) in enumerate(wanted) if status for reply in [(status, message)]}


def test_repeated_purchases_are_found_and_billed_once(spark, scratch):
    def buy(seconds, *ids, customer=1):
        return (BUY, None, {"customer_id": customer, "track_ids": ids}, seconds)

    hour = 3600 * 2
    posted = [
        buy(0, 1, 2), buy(60, 2, 1, 1, 999), buy(119, 1, 2),  # a chain: each within 60 s of the one before
        buy(180, 1, 2),  # 61 s later: billed again
        buy(181, 1), buy(182, 1, 2, customer=2),  # another basket, another customer
        buy(hour - 20, 3), buy(hour + 10, 3), buy(hour + 10, 3),  # across the full hour, with equal times
        buy(300, 999), buy(301, 999),  # never billed
    ]
    log = calls(spark, posted)
    track, *_ = catalog_tables(spark)
    found = api_calls.double_billing(log.union(log), shoppers(spark), track).collect()
    assert sorted((r.call_id, r.first_call_id, str(r.overcharge)) for r in found) == [
        (2, 1, "2.98"), (3, 1, "2.98"), (8, 7, "0.99"), (9, 7, "0.99"),
    ]
    invoice = frame(spark, schemas.INVOICE, [(40, 1, T0, None)])
    lines = frame(spark, schemas.INVOICE_LINE, [])
    for _ in range(2):  # the second run finds the batch committed
        ledger = LedgerStore(spark, f"{scratch}/ledger", invoice, lines)
        got = {r.call_id: r for r in api_calls.bill_once(log, shoppers(spark), track, ledger, 0).collect()}
        assert [(i, got[i].invoice_id) for i in sorted(got) if got[i].status == "invoiced"] == [
            (1, 41), (4, 42), (5, 43), (6, 44), (7, 45),
        ]
        assert [(got[i].status, got[i].first_call_id, got[i].invoice_id, got[i].total) for i in (3, 9)] == [
            ("repeat", 1, 41, None), ("repeat", 7, 45, None),
        ]
        assert {got[i].reason for i in (10, 11)} == {"tracks_not_found"}
        assert ledger.invoices().count() == 6 and ledger.invoice_lines().count() == 2 + 2 + 1 + 2 + 1


def test_billing_once_charges_what_the_shop_billed_without_the_repeats(spark, sf001):
    once = jobs.purchases_billed_once(spark, sf001).agg(F.sum("total")).first()[0]
    twice = jobs.double_billing(spark, sf001).agg(F.sum("overcharge")).first()[0]
    t = ShopTables(spark, sf001)
    judged = api_calls.judge_purchases(type_calls(t.api_call), t.shopper, t.track)
    assert once + twice == judged.where("reason is null").agg(F.sum("_total")).first()[0]


def test_latest_value_before_each_event(spark):
    rows = [(g, at(s), i, v) for i, (g, s, v) in enumerate([("a", 0, 1), ("a", 0, None), ("a", 90_000, None), ("b", 5, None), ("a", 90_000, 4), ("a", 99_999, None)])]
    events = spark.createDataFrame(rows, "g string, ts timestamp_ntz, id int, v int")
    got = latest_before(events, ["g"], ["ts", "id"], F.col("v"), "last").orderBy("id").collect()
    assert [r["last"] for r in got] == [None, 1, 1, None, 1, 4]


def test_numbers_in_order_of_any_type(spark):
    rows = spark.createDataFrame([(c,) for c in "dbcaefbb"], "name string").repartition(4)
    got = number_in_order(rows, [F.desc("name")], "n").orderBy("n").collect()
    assert [(r.name, r.n) for r in got] == list(zip("fedcbbba", range(1, 9)))

"""Planted faults are each reported once; a null foreign key is not an orphan."""

from decimal import Decimal

from storefront import schemas
from storefront.operators import quality
from tests.shop_rows import T0, catalog_tables, frame, shoppers


def tables(spark):
    track, album, artist, genre = catalog_tables(spark)
    track = track.unionByName(frame(spark, schemas.TRACK, [(2, "Twin", 1, 1, Decimal("0.99"))]))
    album = album.unionByName(frame(spark, schemas.ALBUM, [(9, "Lost", 999)]))
    shopper = shoppers(spark).unionByName(
        frame(spark, schemas.SHOPPER, [(4, "Long", "L" * 21, "long@example.com")])
    )
    # Made-up accounts for the test.
    account = frame(
        spark,
        schemas.ACCOUNT,
        [(1, "a@example.com", "h", "usuario", T0), (2, "a@example.com", None, "r" * 21, T0)],
    )
    invoice = frame(
        spark,
        schemas.INVOICE,
        [(1, 1, T0, Decimal("1.98")), (2, 77, T0, Decimal("5.00")), (3, None, None, None)],
    )
    lines = frame(
        spark,
        schemas.INVOICE_LINE,
        [(1, 1, 1, Decimal("0.99"), 2), (2, 2, 1, Decimal("0.99"), 1), (3, 50, 1, Decimal("0.99"), 1)],
    )
    return {
        "artist": artist,
        "album": album,
        "genre": genre,
        "track": track,
        "shopper": shopper,
        "account": account,
        "invoice": invoice,
        "invoice_line": lines,
    }


def test_column_rules(spark):
    got = sorted(tuple(r) for r in quality.column_violations(tables(spark)).collect())
    assert got == [
        ("account", 2, "password_hash", "not_null", None),
        ("account", 2, "role", "max_length", "r" * 21),
        ("shopper", 4, "last_name", "max_length", "L" * 21),
    ]


def test_orphans(spark):
    got = sorted(tuple(r) for r in quality.orphan_keys(tables(spark)).collect())
    assert got == [
        ("album", 9, "artist_id", 999),
        ("invoice", 2, "customer_id", 77),
        ("invoice_line", 3, "invoice_id", 50),
    ]


def test_duplicates(spark):
    got = sorted(tuple(r) for r in quality.duplicate_keys(tables(spark)).collect())
    assert got == [("account", "email", "a@example.com", 2), ("track", "track_id", "2", 2)]


def test_shapes_and_totals(spark):
    t = tables(spark)
    shapes = {(r["shape"], r["row_key"]): list(r["missing"]) for r in quality.shape_violations(t).collect()}
    assert shapes[("track", 6)] == ["unit_price"]
    assert ("artist", 3) not in shapes
    assert shapes[("customer", 3)] == ["last_name"]
    assert shapes[("customer", 2)] == ["email", "first_name"]
    assert shapes[("invoice", 3)] == ["customer_id", "invoice_date", "total"]
    mismatch = {r["invoice_id"]: tuple(r)[1:] for r in quality.invoice_total_mismatch(t["invoice"], t["invoice_line"]).collect()}
    assert mismatch == {2: (Decimal("5.00"), Decimal("0.99"), 1), 3: (None, Decimal("0.00"), 0)}


def test_report_gathers_all_checks(spark):
    report = quality.quality_report(tables(spark))
    counts = {r["check"]: r["count"] for r in report.groupBy("check").count().collect()}
    assert counts == {"column": 3, "orphan": 3, "duplicate": 2}

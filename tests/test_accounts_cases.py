"""Account rules on small made-up tables (addresses and hashes are invented for the test)."""

import datetime

import pytest

from storefront import schemas
from storefront.functions.email import email_is_valid, email_normalized
from storefront.operators import accounts
from storefront.plans import registration
from tests.shop_rows import T0, frame


def at(seconds, micros=0):
    return T0 + datetime.timedelta(seconds=seconds, microseconds=micros)


@pytest.fixture(scope="module")
def stored(spark):
    return frame(
        spark,
        schemas.ACCOUNT,
        [
            (1, "a@example.com", "h1", "usuario", T0),
            (2, "boss@example.com", "h2", "admin", T0),
            (3, "plain@example.com", "h3", None, T0),
            (4, "Dup@example.com", "h4", "editor", T0),
            (5, "Dup@example.com", "h5", "admin", T0),
        ],
    )


@pytest.mark.parametrize(
    "email,normalized",
    [
        ("a@example.com", "a@example.com"),
        ("Ann@Example.COM", "Ann@example.com"),
        ("a.b-c+d@sub.example.org", "a.b-c+d@sub.example.org"),
        ("a@ex.c0m", "a@ex.c0m"),
        ("x" * 64 + "@example.com", "x" * 64 + "@example.com"),
        ("x" * 65 + "@example.com", None),
        ("a b@example.com", None),
        ("a\t@example.com", None),
        (".a@example.com", None),
        ("a.@example.com", None),
        ("a..b@example.com", None),
        ("a@example", None),
        ("a@-ex.com", None),
        ("a@ex-.com", None),
        ("a@ex.1com", None),
        ("a@@example.com", None),
        ("a(b)@example.com", None),
        ("@example.com", None),
        ("", None),
        (None, None),
    ],
)
def test_email_rules(spark, email, normalized):
    from pyspark.sql import functions as F

    row = spark.createDataFrame([(email,)], "email string").select(
        email_is_valid(F.col("email")).alias("v"), email_normalized(F.col("email")).alias("n")
    ).collect()[0]
    assert row["v"] == (normalized is not None)
    assert row["n"] == normalized


def signup_rows(spark, rows):
    return frame(spark, schemas.SIGNUP, rows)


def test_public_registration(spark, stored):
    rows = signup_rows(
        spark,
        [
            (1, "a@example.com", "p", 8, None, None, at(1)),
            (2, "a@EXAMPLE.com", "p", 8, None, None, at(2)),
            (3, "A@example.com", "p", 8, "admin", None, at(3)),
            (4, "new@example.com", "p", 8, None, None, at(5)),
            (5, "new@Example.com", "p", 8, None, None, at(4)),
            (6, "bad", "p", 8, None, None, at(6)),
            (7, None, "p", 8, None, None, at(7)),
            (8, "nohash@example.com", None, 8, None, None, at(8)),
            (9, "y" * 60 + "@" + "d" * 40 + ".com", "p", 8, None, None, at(9)),
            (4, "new@example.com", "p", 8, None, None, at(5)),
        ],
    )
    got = {r["request_id"]: r for r in registration.register_public(rows, stored).collect()}
    assert len(got) == 9
    assert got[1]["reason"] == got[2]["reason"] == "email_taken"
    assert (got[3]["status"], got[3]["role"], got[3]["user_id"]) == ("created", "usuario", 6)
    assert got[5]["status"] == "created" and got[5]["email"] == "new@example.com" and got[5]["user_id"] == 7
    assert got[4]["reason"] == "email_taken" and got[4]["role"] is None and got[4]["user_id"] is None
    assert got[6]["reason"] == "invalid_email" and got[6]["email"] is None
    assert got[7]["reason"] == got[8]["reason"] == "malformed"
    assert got[9]["reason"] == "too_long"


def test_admin_registration(spark, stored):
    rows = signup_rows(
        spark,
        [
            (1, "x@example.com", "p", 8, "admin", "boss@example.com", at(1)),
            (2, "y@example.com", "p", 8, None, "boss@example.com", at(2)),
            (3, "z@example.com", "p", 8, "admin", "plain@example.com", at(3)),
            (4, "z@example.com", "p", 8, "admin", "nobody@example.com", at(4)),
            (5, "w@example.com", "p", 8, "r" * 31, "boss@example.com", at(5)),
            (6, "v@example.com", "p", 8, "admin", "Dup@example.com", at(6)),
            (7, "u@example.com", "p", 8, "admin", "BOSS@example.com", at(7)),
        ],
    )
    got = {r["request_id"]: r for r in registration.register_admin(rows, stored).collect()}
    assert (got[1]["status"], got[1]["role"], got[1]["user_id"]) == ("created", "admin", 6)
    assert (got[2]["status"], got[2]["role"], got[2]["user_id"]) == ("created", "usuario", 7)
    assert got[3]["reason"] == "forbidden" and got[3]["role"] == "admin"
    assert got[4]["reason"] == "unknown_user"
    assert got[5]["reason"] == "too_long"
    assert got[6]["reason"] == "forbidden"
    assert got[7]["reason"] == "unknown_user"


def test_one_batch_of_both_routes(spark, stored):
    rows = signup_rows(
        spark,
        [
            (1, "same@example.com", "p", 8, None, "boss@example.com", at(2)),
            (2, "same@example.com", "p", 8, None, None, at(1)),
        ],
    )
    after = registration.users_append(rows, stored)
    new = {r["request_id"]: r for r in after.where("request_id IS NOT NULL").collect()}
    assert list(new) == [2] and new[2]["user_id"] == 6 and new[2]["created_at"] == at(1)
    assert after.count() == 6


def test_login_decisions(spark, stored):
    log = frame(
        spark,
        schemas.AUTH_LOG,
        [
            (1, "/auth/login", "a@EXAMPLE.com", True, None, at(0)),
            (2, "/auth/login", "a@example.com", False, None, at(0)),
            (3, "/auth/login", "ghost@example.com", True, None, at(0)),
            (4, "/auth/login", "a@example.com", None, None, at(0)),
            (5, "/auth/login", "not an email", True, None, at(0)),
            (6, "/auth/login", "Dup@example.com", True, None, at(0)),
        ],
    )
    got = {r["log_id"]: r for r in accounts.login_resolve(log, stored).collect()}
    assert got[1]["outcome"] == "accepted" and got[1]["subject"] == "a@example.com"
    assert got[1]["expires_at"] == at(3600)
    assert got[2]["outcome"] == got[3]["outcome"] == "bad_credentials"
    assert got[2]["subject"] is None and got[2]["expires_at"] is None
    assert got[4]["outcome"] == got[5]["outcome"] == "malformed"
    assert got[6]["role"] == "editor"


def test_access_audit(spark, stored):
    log = frame(
        spark,
        schemas.AUTH_LOG,
        [
            (1, "/auth/me", "a@example.com", None, at(0, 900000), at(0, 100000)),
            (2, "/auth/me", "a@example.com", None, at(0, 900000), at(1)),
            (3, "/auth/register/admin", "plain@example.com", None, at(60), at(0)),
            (4, "/auth/me", "", None, at(60), at(0)),
            (5, "/auth/me", None, None, at(60), at(0)),
            (6, "/auth/me", "A@example.com", None, at(60), at(0)),
            (7, "/auth/register/admin", "boss@example.com", None, at(60), at(0)),
            (8, "/auth/me", "a@example.com", None, None, at(0)),
            (9, "/auth/register/admin", "Dup@example.com", None, at(60), at(0)),
        ],
    )
    got = {r["log_id"]: r for r in accounts.access_audit(log, stored).collect()}
    outcome = {k: v["outcome"] for k, v in got.items()}
    assert outcome == {
        1: "allowed",
        2: "expired",
        3: "forbidden",
        4: "no_subject",
        5: "no_subject",
        6: "unknown_user",
        7: "allowed",
        8: "expired",
        9: "forbidden",
    }
    assert got[3]["needs_admin"] and got[3]["role"] is None and got[6]["role"] is None


def test_profile_and_admins(stored):
    assert [tuple(r) for r in accounts.user_profile(stored, "Dup@example.com").collect()] == [
        ("Dup@example.com", "editor")
    ]
    assert accounts.user_profile(stored, "dup@example.com").count() == 0
    assert accounts.user_profile(stored, None).count() == 0
    assert sorted(r["user_id"] for r in accounts.admin_users(stored).collect()) == [2, 5]

"""Typing of the raw JSON bodies that clients post to the shop.

A body must be exactly one JSON object: a purchase (customer_id, track_ids), a sign-up
(email, password, role) or a login (email, password). Fields are read as variants, which
keep their JSON type, so 12 and "12" are told apart; a repeated key's last value counts,
and other keys are ignored. Every call gets the list of its missing or ill-typed fields.
Passwords are never kept, only their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront import schemas
from storefront.functions.email import email_normalized
from storefront.functions.rows import distinct_by_key

PURCHASE = "/purchase"
SIGNUP = "/auth/register"
ADMIN_SIGNUP = "/auth/register/admin"
LOGIN = "/auth/login"

FIELDS_BY_ROUTE = {
    PURCHASE: ["customer_id", "track_ids"],
    SIGNUP: ["email", "password", "role"],
    ADMIN_SIGNUP: ["email", "password", "role"],
    LOGIN: ["email", "password"],
}
FIELDS = ["customer_id", "email", "password", "role", "track_ids"]
TYPED = ["customer_id", "track_ids", "email", "password_length", "role"]

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_BODY = "array<struct<" + ",".join(f"{name}:variant" for name in FIELDS) + ">>"


def _is(value: Column, kind: str) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith(kind), F.lit(False))


def _text(value: Column) -> Column:
    """The variant's text if it is a JSON string, else null."""
    return F.when(_is(value, "STRING"), F.try_variant_get(value, "$", "string"))


def _integer(value: Column) -> Column:
    """A number with zero fraction, or text of digits with an optional sign, within 64 bits."""
    text = F.try_variant_get(value, "$", "string")
    real = F.try_variant_get(value, "$", "double")
    whole = (F.floor(real) == real) & (F.abs(real) < F.lit(2.0**63))
    return (
        F.when(_is(value, "BIGINT"), F.try_variant_get(value, "$", "bigint"))
        .when(_is(value, "STRING") & text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))
        .when(_is(value, "DECIMAL") & text.rlike(r"\A-?[0-9]+(\.0*)?\z"), F.substring_index(text, ".", 1).try_cast("bigint"))
        .when((_is(value, "DOUBLE") | _is(value, "FLOAT")) & whole, real.cast("bigint"))
    )


def _read_body(calls: DataFrame) -> DataFrame:
    """Add `_b`, the body's fields, or null when the body isn't exactly one JSON object.

    The reader stops after the first complete value. Inside brackets, and inside an
    object, text after the body breaks at least one of the two.
    """
    listed = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), _BODY, _STRICT_JSON)
    nested = F.from_json(F.concat(F.lit('{"body":'), "body", F.lit("}")), "body string", _STRICT_JSON)
    return (
        calls.withColumns({"_listed": listed, "_nested": nested["body"]})
        .withColumn("_b", F.when((F.size("_listed") == 1) & F.col("_nested").isNotNull(), F.get("_listed", F.lit(0))))
        .drop("_listed", "_nested")
    )


def type_calls(api_call: DataFrame) -> DataFrame:
    """One row per call of the known routes: call_id, route, subject, received_at, valid,
    bad_fields and the typed fields, which are null for other routes and invalid calls."""
    calls = distinct_by_key(api_call.where(F.col("route").isin(*FIELDS_BY_ROUTE)), "call_id")
    # An absent role means the default one; a role that cannot be read is there all the same.
    no_role = F.col("_b.role").isNull() & ~F.array_contains(F.json_object_keys("body"), "role")
    items = F.transform(F.try_variant_get("_b.track_ids", "$", "array<variant>"), _integer)
    read = _read_body(calls).withColumns(
        {
            "_customer_id": _integer(F.col("_b.customer_id")),
            "_track_ids": F.when(_is(F.col("_b.track_ids"), "ARRAY"), items),
            "_email": email_normalized(_text(F.col("_b.email"))),
            "_password_length": F.length(_text(F.col("_b.password"))),
            "_role": F.when(no_role, F.lit(schemas.DEFAULT_ROLE)).otherwise(_text(F.col("_b.role"))),
            "_null_role": _is(F.col("_b.role"), "VOID"),
        }
    )
    good = {
        "customer_id": F.col("_customer_id").isNotNull(),
        "email": F.col("_email").isNotNull(),
        "password": F.col("_password_length").isNotNull(),
        "role": F.col("_role").isNotNull() | F.col("_null_role"),
        "track_ids": F.col("_track_ids").isNotNull() & ~F.coalesce(F.exists("_track_ids", F.isnull), F.lit(False)),
    }
    owns = {name: F.col("route").isin(*[r for r, names in FIELDS_BY_ROUTE.items() if name in names]) for name in FIELDS}
    bad = F.array_compact(F.array(*[F.when(owns[name] & ~good[name], F.lit(name)) for name in FIELDS]))
    judged = read.withColumn("bad_fields", F.when(F.col("_b").isNull(), F.array(F.lit("body"))).otherwise(bad))
    valid = F.size("bad_fields") == 0
    shown = [
        F.when(valid & owns[name.removesuffix("_length")], F.col(f"_{name}")).alias(name) for name in TYPED
    ]
    return judged.select("call_id", "route", "subject", "received_at", valid.alias("valid"), "bad_fields", *shown)


def write_typed_calls(typed: DataFrame, path: str) -> None:
    """Store purchases, sign-ups and logins as tables of their own under path, and the
    invalid calls with their bad fields as `quarantine`. No body and no password is stored."""
    about = ["call_id", "received_at"]
    valid = typed.where("valid")
    tables = {
        "purchases": valid.where(F.col("route") == PURCHASE).select(*about, "customer_id", "track_ids"),
        "signups": valid.where(F.col("route").isin(SIGNUP, ADMIN_SIGNUP)).select(
            *about, "route", "subject", "email", "password_length", "role"
        ),
        "logins": valid.where(F.col("route") == LOGIN).select(*about, "email", "password_length"),
        "quarantine": typed.where("not valid").select(*about, "route", "subject", "bad_fields"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{path}/{name}")

"""Replay the log of posted calls: what the shop answered, and what it billed twice.

Purchases are judged by the strict checkout, sign-ups of both routes together by the
registration rules. The shop bills a basket again when the client posts it again; such
repeats are found by comparing purchases of one customer with equal billed tracks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront import schemas
from storefront.functions.timelines import latest_before
from storefront.operators.accounts import accounts_by_email
from storefront.plans.checkout import classify
from storefront.plans.registration import BOTH, judge_reasons
from storefront.session import materialize
from storefront.sinks.ledger import LedgerStore
from storefront.sources.api_calls import ADMIN_SIGNUP, PURCHASE, SIGNUP, type_calls

# Status and message of each outcome, as the shop's clients see them.
REPLIES = {
    "invoiced": (200, None),
    "customer_not_found": (404, "Cliente no encontrado"),
    "tracks_not_found": (404, "Canciones no encontradas"),
    "null_price": (500, None),
    "total_overflow": (500, None),
    "created": (200, "Usuario creado"),
    "email_taken": (400, "Email ya registrado"),
    "too_long": (500, None),
    "invalid_body": (422, None),
    "no_subject": (401, "Token inválido"),
    "unknown_user": (401, "Usuario no encontrado"),
    "forbidden": (403, "Se requiere rol admin"),
}

REPEAT_SECONDS = 60


def judge_purchases(typed: DataFrame, shopper: DataFrame, track: DataFrame) -> DataFrame:
    """Posted purchases judged under the strict checkout rules, with their priced lines."""
    requests = typed.where(F.col("valid") & (F.col("route") == PURCHASE)).select(
        F.col("call_id").alias("request_id"), "customer_id", "track_ids", F.col("received_at").alias("requested_at")
    )
    return classify(requests, shopper, track)


def _admin_refusals(typed: DataFrame, account: DataFrame) -> DataFrame:
    """Calls of the admin route that fail before their body is read, with the outcome."""
    calls = typed.where(F.col("route") == ADMIN_SIGNUP).select("call_id", "subject")
    nobody = F.col("subject").isNull() | (F.col("subject") == "")
    actors = accounts_by_email(account).select(F.col("email").alias("subject"), "role", F.lit(True).alias("found"))
    known = calls.where(~nobody).join(actors, "subject", "left")
    refused = known.select(
        "call_id",
        F.when(F.col("found").isNull(), "unknown_user")
        .when(~F.col("role").eqNullSafe(schemas.ADMIN_ROLE), "forbidden")
        .alias("outcome"),
    ).where(F.col("outcome").isNotNull())
    return refused.unionByName(calls.where(nobody).select("call_id", F.lit("no_subject").alias("outcome")))


def _signup_outcomes(typed: DataFrame, refused: DataFrame, account: DataFrame) -> DataFrame:
    """Outcome of every sign-up with a valid body that reaches the registration rules."""
    signups = (
        typed.where(F.col("valid") & F.col("route").isin(SIGNUP, ADMIN_SIGNUP))
        .join(refused, "call_id", "left_anti")
        .select(
            F.col("call_id").alias("request_id"),
            "email",
            F.lit("").alias("password_hash"),  # the rules only ask whether there is one
            F.col("password_length"),
            "role",
            F.when(F.col("route") == ADMIN_SIGNUP, F.col("subject")).alias("actor_email"),
            F.col("received_at").alias("requested_at"),
        )
    )
    return judge_reasons(signups, account, BOTH).select(
        F.col("request_id").alias("call_id"), F.coalesce("reason", F.lit("created")).alias("outcome")
    )


def _reply(part: int, outcome: Column, kind: str) -> Column:
    known = F.create_map(*[F.lit(x) for name, reply in REPLIES.items() for x in (name, reply[part])])
    return known[outcome].cast(kind)


def api_replies(
    api_call: DataFrame, shopper: DataFrame, track: DataFrame, account: DataFrame
) -> DataFrame:
    """Status and message that each posted purchase and sign-up was answered with."""
    routes = F.col("route").isin(PURCHASE, SIGNUP, ADMIN_SIGNUP)
    typed = materialize(type_calls(api_call.where(routes)), "typed-calls")
    purchases = judge_purchases(typed, shopper, track)
    refused = materialize(_admin_refusals(typed, account), "refused-calls")
    invalid = typed.where("not valid").join(refused, "call_id", "left_anti")
    outcomes = (
        purchases.select(F.col("request_id").alias("call_id"), F.coalesce("reason", F.lit("invoiced")).alias("outcome"))
        .unionByName(_signup_outcomes(typed, refused, account))
        .unionByName(refused)
        .unionByName(invalid.select("call_id", F.lit("invalid_body").alias("outcome")))
    )
    by_admin = (F.col("outcome") == "created") & (F.col("route") == ADMIN_SIGNUP)
    created = F.concat(F.lit("Usuario '"), F.coalesce("role", F.lit("None")), F.lit("' creado"))
    message = F.when(by_admin, created).otherwise(_reply(1, F.col("outcome"), "string"))
    return typed.select("call_id", "route", "role").join(outcomes, "call_id").select(
        "call_id", "route", _reply(0, F.col("outcome"), "int").alias("status"), message.alias("message")
    )


def find_repeats(purchases: DataFrame, seconds: int = REPEAT_SECONDS) -> DataFrame:
    """Billed purchases posted again within `seconds` of an equal one just before.

    Two purchases are equal when their customer and their sets of billed tracks are. Gives
    request_id, first_id (the last purchase before it that is no repeat itself),
    customer_id, requested_at and total.
    """
    billed = purchases.where(F.col("reason").isNull()).withColumn("tracks", F.col("_lines.track_id"))
    same, order = ["customer_id", "tracks"], ["requested_at", "request_id"]
    billed = billed.select("request_id", *same, "requested_at", F.col("_total").cast("decimal(10,2)").alias("total"))
    timed = latest_before(billed, same, order, F.col("requested_at"), "before")
    again = F.col("requested_at") <= F.col("before") + F.make_dt_interval(secs=F.lit(seconds))
    marked = materialize(timed.withColumn("again", F.coalesce(again, F.lit(False))), "repeated-purchases")
    first = latest_before(marked, same, order, F.when(~F.col("again"), F.col("request_id")), "first_id")
    return first.where("again").select("request_id", "first_id", "customer_id", "requested_at", "total")


def double_billing(api_call: DataFrame, shopper: DataFrame, track: DataFrame) -> DataFrame:
    """One row for each purchase that the shop billed although it repeats the one before."""
    typed = type_calls(api_call.where(F.col("route") == PURCHASE))
    purchases = judge_purchases(materialize(typed, "typed-purchases"), shopper, track)
    return find_repeats(purchases).select(
        F.col("request_id").alias("call_id"),
        F.col("first_id").alias("first_call_id"),
        "customer_id",
        F.col("requested_at").alias("received_at"),
        F.col("total").alias("overcharge"),
    )


def bill_once(
    api_call: DataFrame, shopper: DataFrame, track: DataFrame, ledger: LedgerStore, batch_id: int
) -> DataFrame:
    """Bill every posted purchase in the ledger, but a repeated one only once.

    Invoices, their lines and the rejects are committed as one batch; a batch that was
    committed before bills nothing again. Gives the outcome of each call, where a repeat
    shows the call and invoice that it repeats.
    """
    typed = materialize(type_calls(api_call.where(F.col("route") == PURCHASE)), "typed-purchases")
    repeats = materialize(find_repeats(judge_purchases(typed, shopper, track)), "repeats")
    once = typed.join(repeats.select(F.col("request_id").alias("call_id")), "call_id", "left_anti")
    requests = once.select(
        F.col("call_id").alias("request_id"), "customer_id", "track_ids", F.col("received_at").alias("requested_at")
    )
    ledger.commit_checkout(requests, shopper, track, batch_id)
    billed = ledger.results().join(typed.select(F.col("call_id").alias("request_id")), "request_id", "left_semi")
    nothing = F.lit(None)
    results = billed.select(
        F.col("request_id").alias("call_id"), "status", "reason", "customer_id",
        nothing.cast("bigint").alias("first_call_id"), "invoice_id", "total",
    )
    first = billed.select(F.col("request_id").alias("first_id"), "invoice_id")
    repeated = repeats.drop("total").join(first, "first_id").select(
        F.col("request_id").alias("call_id"),
        F.lit("repeat").alias("status"),
        nothing.cast("string").alias("reason"),
        "customer_id",
        F.col("first_id").alias("first_call_id"),
        "invoice_id",
        nothing.cast("decimal(10,2)").alias("total"),
    )
    return results.unionByName(repeated)

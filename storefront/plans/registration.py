"""Bulk sign-up loading: public and admin registration judged as one batch.

A sign-up with no actor_email came through the public route and always gets
the role 'usuario'; one with an actor_email came through the admin route, which
requires the actor to be a stored account whose role is exactly 'admin', and
keeps the requested role ('usuario' when none). First applying reason wins:

* admin route only: unknown_user, forbidden
* both routes: malformed, invalid_email, email_taken, too_long

email_taken covers an address already stored and an address an earlier
sign-up of the same batch (by requested_at, request_id) creates. The earliest
eligible sign-up per address is found with an aggregate (map-side partial, no
per-address window), then joined back on the address.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront import schemas
from storefront.functions.email import email_normalized
from storefront.functions.ids import assign_dense_ids, max_key
from storefront.operators.accounts import accounts_by_email, earliest_per_email, signups
from storefront.session import materialize

PUBLIC = "public"
ADMIN = "admin"
BOTH = "both"

RESULT_COLUMNS = ["request_id", "status", "reason", "email", "role", "user_id"]


@dataclass
class SignupBatch:
    """Judged sign-ups of one batch plus the account rows they add."""

    judged: DataFrame

    @property
    def results(self) -> DataFrame:
        """request_id, status, reason, email (normalised), role, user_id.

        Public rejects show no role; admin-route rows show the role they asked for.
        """
        role = F.when(F.col("_admin_route") | F.col("reason").isNull(), F.col("_role"))
        return self.judged.select(
            "request_id",
            F.when(F.col("reason").isNull(), "created").otherwise("rejected").alias("status"),
            "reason",
            F.col("_norm").alias("email"),
            role.alias("role"),
            "user_id",
        )

    @property
    def new_accounts(self) -> DataFrame:
        return self.judged.where(F.col("reason").isNull()).select(
            "user_id",
            F.col("_norm").alias("email"),
            "password_hash",
            F.col("_role").alias("role"),
            F.col("requested_at").alias("created_at"),
            "request_id",
        )

    @property
    def rejects(self) -> DataFrame:
        return self.judged.where(F.col("reason").isNotNull()).select(
            "request_id", "reason", F.col("_norm").alias("email"), "requested_at"
        )


def of_route(signup: DataFrame, route: str) -> DataFrame:
    """The sign-ups that came through the chosen route(s)."""
    if route == PUBLIC:
        return signup.where(F.col("actor_email").isNull())
    if route == ADMIN:
        return signup.where(F.col("actor_email").isNotNull())
    return signup


def judge_reasons(signup: DataFrame, account: DataFrame, route: str = BOTH) -> DataFrame:
    """Every distinct sign-up of the chosen route(s) with its reason (null = created),
    judged against the stored accounts; no user ids yet."""
    rows = signups(of_route(signup, route))

    actors = accounts_by_email(account).select(
        F.col("email").alias("actor_email"),
        F.col("role").alias("_actor_role"),
        F.lit(True).alias("_actor_found"),
    )
    stored = (
        account.where(F.col("email").isNotNull())
        .select(F.col("email").alias("_norm"), F.lit(True).alias("_stored"))
        .dropDuplicates(["_norm"])
    )
    admin_route = F.col("actor_email").isNotNull()
    prepared = (
        rows.join(actors, "actor_email", "left")
        .withColumn("_admin_route", admin_route)
        .withColumn("_norm", email_normalized(F.col("email")))
        .withColumn(
            "_role",
            F.when(admin_route, F.coalesce(F.col("role"), F.lit(schemas.DEFAULT_ROLE))).otherwise(
                F.lit(schemas.DEFAULT_ROLE)
            ),
        )
        .join(stored, "_norm", "left")
    )
    too_long = (F.length("_norm") > schemas.ACCOUNT_EMAIL_MAX) | (
        F.col("_admin_route") & (F.length("_role") > schemas.ACCOUNT_ROLE_MAX)
    )
    own_reason = (
        F.when(F.col("_admin_route") & F.col("_actor_found").isNull(), "unknown_user")
        .when(
            F.col("_admin_route") & ~F.col("_actor_role").eqNullSafe(schemas.ADMIN_ROLE), "forbidden"
        )
        .when(F.col("email").isNull() | F.col("password_hash").isNull(), "malformed")
        .when(F.col("_norm").isNull(), "invalid_email")
        .when(F.col("_stored").isNotNull(), "email_taken")
        .when(too_long, "too_long")
    )
    judged_alone = prepared.withColumn("_own", own_reason)
    firsts = earliest_per_email(judged_alone.where(F.col("_own").isNull()), "_norm")
    taken_earlier = F.col("_first").isNotNull() & (
        F.col("_first") < F.struct("requested_at", "request_id")
    )
    final_reason = (
        F.when(F.col("_own").isin("unknown_user", "forbidden", "malformed", "invalid_email", "email_taken"), F.col("_own"))
        .when(taken_earlier, F.lit("email_taken"))
        .otherwise(F.col("_own"))
    )
    return judged_alone.join(firsts, "_norm", "left").withColumn("reason", final_reason)


def judge_signups(signup: DataFrame, account: DataFrame, route: str = BOTH) -> SignupBatch:
    """Judge every distinct sign-up of the chosen route(s) and number the created ones:
    user_id = largest stored user_id + rank in request_id order."""
    # Created rows, rejects and key ranges all read the judgement: write it once.
    judged = materialize(judge_reasons(signup, account, route), f"signups-{route}")
    created = assign_dense_ids(
        judged.where(F.col("reason").isNull()),
        ["request_id"],
        "user_id",
        start=max_key(account, "user_id"),
        bounds_from=signup,
    )
    rejected = judged.where(F.col("reason").isNotNull()).withColumn("user_id", F.lit(None).cast("bigint"))
    return SignupBatch(judged=created.unionByName(rejected))


def register_public(signup: DataFrame, account: DataFrame) -> DataFrame:
    return judge_signups(signup, account, PUBLIC).results


def register_admin(signup: DataFrame, account: DataFrame) -> DataFrame:
    return judge_signups(signup, account, ADMIN).results


def accounts_after(account: DataFrame, batch: SignupBatch) -> DataFrame:
    """Stored accounts unchanged (request_id null) plus the batch's new accounts."""
    stored = account.select(
        "user_id", "email", "password_hash", "role", "created_at", F.lit(None).cast("bigint").alias("request_id")
    )
    return stored.unionByName(batch.new_accounts)


def users_append(signup: DataFrame, account: DataFrame) -> DataFrame:
    return accounts_after(account, judge_signups(signup, account, BOTH))


# Expected-result SQL (DuckDB) over views named like the tables.
_NORMALIZED = (
    "CASE WHEN coalesce((email IS NOT NULL AND len(string_split(email, '@')) = 2"
    r""" AND regexp_matches(split_part(email, '@', 1), '^[^\pZ\p{Cc}()<>\[\]:;,"\\]{1,64}$')"""
    " AND NOT starts_with(split_part(email, '@', 1), '.')"
    " AND NOT ends_with(split_part(email, '@', 1), '.')"
    " AND strpos(split_part(email, '@', 1), '..') = 0"
    r""" AND regexp_matches(split_part(email, '@', 2), '^[A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?(\.[A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?)+$')"""
    r""" AND regexp_matches(split_part(email, '@', 2), '\.[A-Za-z][^.]*$')), false)"""
    " THEN split_part(email, '@', 1) || '@' || lower(split_part(email, '@', 2)) END"
)

JUDGED_SIGNUPS_SQL = (
    """
WITH s AS (SELECT *, """
    + _NORMALIZED
    + """ AS norm FROM (SELECT DISTINCT * FROM signup WHERE {route_filter})),
a AS (SELECT email, arg_min(role, user_id) AS role FROM account WHERE email IS NOT NULL GROUP BY email),
x AS (
  SELECT s.*, s.actor_email IS NOT NULL AS adm,
         CASE WHEN s.actor_email IS NOT NULL THEN coalesce(s.role, 'usuario') ELSE 'usuario' END AS new_role,
         act.email IS NOT NULL AS actor_found, act.role AS actor_role
  FROM s LEFT JOIN a act ON act.email = s.actor_email),
y AS (
  SELECT x.*,
    CASE WHEN adm AND NOT actor_found THEN 'unknown_user'
         WHEN adm AND actor_role IS DISTINCT FROM 'admin' THEN 'forbidden'
         WHEN email IS NULL OR password_hash IS NULL THEN 'malformed'
         WHEN norm IS NULL THEN 'invalid_email'
         WHEN norm IN (SELECT email FROM account WHERE email IS NOT NULL) THEN 'email_taken'
         WHEN length(norm) > 100 OR (adm AND length(new_role) > 20) THEN 'too_long' END AS own
  FROM x),
w AS (SELECT norm, min(requested_at) AS w_at,
             arg_min(request_id, (requested_at, request_id)) AS w_id
      FROM y WHERE own IS NULL GROUP BY norm),
z AS (
  SELECT y.*,
    CASE WHEN own IN ('unknown_user', 'forbidden', 'malformed', 'invalid_email', 'email_taken') THEN own
         WHEN w.w_id IS NOT NULL AND (w.w_at < y.requested_at
              OR (w.w_at = y.requested_at AND w.w_id < y.request_id)) THEN 'email_taken'
         ELSE own END AS reason
  FROM y LEFT JOIN w USING (norm))
SELECT z.*, CASE WHEN reason IS NULL THEN (SELECT coalesce(max(user_id), 0) FROM account)
                 + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id) END AS user_id
FROM z
"""
)

REGISTER_PUBLIC_SQL = (
    "SELECT request_id, CASE WHEN reason IS NULL THEN 'created' ELSE 'rejected' END AS status, reason,"
    " norm AS email, CASE WHEN reason IS NULL THEN new_role END AS role, user_id FROM ("
    + JUDGED_SIGNUPS_SQL.replace("{route_filter}", "actor_email IS NULL")
    + ")"
)

REGISTER_ADMIN_SQL = (
    "SELECT request_id, CASE WHEN reason IS NULL THEN 'created' ELSE 'rejected' END AS status, reason,"
    " norm AS email, new_role AS role, user_id FROM ("
    + JUDGED_SIGNUPS_SQL.replace("{route_filter}", "actor_email IS NOT NULL")
    + ")"
)

USERS_APPEND_SQL = (
    "SELECT user_id, email, password_hash, role, created_at, CAST(NULL AS BIGINT) AS request_id FROM account"
    " UNION ALL SELECT user_id, norm AS email, password_hash, new_role AS role,"
    " requested_at AS created_at, request_id FROM ("
    + JUDGED_SIGNUPS_SQL.replace("{route_filter}", "true")
    + ") WHERE reason IS NULL"
)

SIGNUP_OUTCOMES_SQL = (
    "SELECT request_id, CASE WHEN reason IS NULL THEN 'created' ELSE 'rejected' END AS status, reason,"
    " norm AS email, CASE WHEN adm OR reason IS NULL THEN new_role END AS role, user_id FROM ("
    + JUDGED_SIGNUPS_SQL.replace("{route_filter}", "true")
    + ")"
)

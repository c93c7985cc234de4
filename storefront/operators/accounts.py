"""Account checks over the sign-up log, the auth log and the account table.

Accounts are matched by exact email text (case matters); when several stored
accounts share an address the one with the lowest user_id counts. That lookup
is an aggregate to one row per address, so joins against it never multiply
rows. First-wins among sign-ups for one address is also an aggregate (the
earliest (requested_at, request_id) per address, with a map-side partial step)
rather than a window over the address's rows, so an address that receives a
large share of all sign-ups never has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront import schemas
from storefront.functions.text import whole_second
from storefront.functions.email import email_is_valid, email_normalized
from storefront.functions.rows import distinct_by_key
from storefront.functions.timelines import latest_before
from storefront.session import materialize

LOGIN_ROUTE = "/auth/login"
ADMIN_ROUTE = "/auth/register/admin"


def signups(signup: DataFrame) -> DataFrame:
    """One row per sign-up request_id; redelivered rows are identical copies."""
    return distinct_by_key(signup, "request_id")


def accounts_by_email(account: DataFrame) -> DataFrame:
    """One row per stored email: the lowest user_id holding it and that account's role."""
    first = F.min(F.struct("user_id", "role"))
    return (
        account.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(first.alias("_first"))
        .select("email", F.col("_first.user_id").alias("user_id"), F.col("_first.role").alias("role"))
    )


def email_validate(signup: DataFrame) -> DataFrame:
    """Each sign-up's raw email, whether it is valid, and its normalised form."""
    return signups(signup).select(
        "request_id",
        "email",
        email_is_valid(F.col("email")).alias("valid"),
        email_normalized(F.col("email")).alias("normalized"),
    )


def password_policy(signup: DataFrame, minimum: int = 6) -> DataFrame:
    """The form's password rule: at least six characters; a missing length fails."""
    ok = F.coalesce(F.col("password_length") >= minimum, F.lit(False))
    return signups(signup).select("request_id", "password_length", ok.alias("ok"))


def signups_new(signup: DataFrame, account: DataFrame) -> DataFrame:
    """Valid sign-ups whose normalised address no stored account holds (exact match)."""
    valid = email_validate(signup).where("valid").select("request_id", F.col("normalized").alias("email"))
    stored = account.select("email").where(F.col("email").isNotNull()).distinct()
    return valid.join(stored, "email", "left_anti").select("request_id", "email")


def earliest_per_email(rows: DataFrame, email_col: str = "email") -> DataFrame:
    """Per address, the (requested_at, request_id) of its earliest row."""
    return rows.groupBy(email_col).agg(
        F.min(F.struct("requested_at", "request_id")).alias("_first")
    )


def signup_first_wins(signup: DataFrame) -> DataFrame:
    """Valid sign-ups, flagging per address the earliest one that fits the column.

    Addresses over the account table's limit are never first. The winner of
    each address is found by an aggregate and joined back by its unique
    request_id, so no join or window groups by a possibly hot address.
    """
    valid = (
        signups(signup)
        .select("request_id", "requested_at", email_normalized(F.col("email")).alias("email"))
        .where(F.col("email").isNotNull())
    )
    fits = valid.where(F.length("email") <= schemas.ACCOUNT_EMAIL_MAX)
    winners = earliest_per_email(fits).select(
        F.col("_first.request_id").alias("request_id"), F.lit(True).alias("_win")
    )
    return valid.join(winners, "request_id", "left").select(
        "request_id", "email", F.coalesce("_win", F.lit(False)).alias("is_first")
    )


def user_profile(account: DataFrame, email: str | None) -> DataFrame:
    """The account with exactly this email (lowest user_id), showing only email and role."""
    if email is None:
        return accounts_by_email(account).where(F.lit(False)).select("email", "role")
    return accounts_by_email(account.where(F.col("email") == F.lit(email))).select("email", "role")


def admin_users(account: DataFrame) -> DataFrame:
    """Accounts whose role is exactly 'admin'; a null role does not pass."""
    return account.where(F.col("role").eqNullSafe(schemas.ADMIN_ROLE)).select("user_id", "email")


def auth_entries(auth_log: DataFrame) -> DataFrame:
    """One row per log_id; redelivered rows are identical copies."""
    return distinct_by_key(auth_log, "log_id")


def decide_logins(auth_log: DataFrame, account: DataFrame) -> DataFrame:
    """log_id, logged_at, email (normalised), outcome and _role of each login attempt."""
    logins = auth_entries(auth_log.where(F.col("route") == LOGIN_ROUTE))
    attempts = logins.select(
        "log_id",
        "password_ok",
        "logged_at",
        F.col("email").alias("_raw"),
        email_normalized(F.col("email")).alias("email"),
    )
    matched = attempts.join(
        accounts_by_email(account).select("email", F.col("role").alias("_role"), F.lit(True).alias("_found")),
        "email",
        "left",
    )
    outcome = (
        F.when(
            F.col("_raw").isNull() | F.col("password_ok").isNull() | F.col("email").isNull(),
            "malformed",
        )
        .when(F.col("_found").isNull() | ~F.col("password_ok"), "bad_credentials")
        .otherwise("accepted")
    )
    return matched.select("log_id", "logged_at", "email", "_role", outcome.alias("outcome"))


def login_resolve(auth_log: DataFrame, account: DataFrame) -> DataFrame:
    """Decide each login attempt: accepted with the token's claims, or one shared failure.

    Unknown address and wrong password give the same 'bad_credentials'; an
    attempt with no address, no verdict or an invalid address is 'malformed'.
    """
    accepted = F.col("outcome") == "accepted"
    expires = F.col("logged_at") + F.expr(f"INTERVAL {schemas.TOKEN_MINUTES} MINUTES")
    return decide_logins(auth_log, account).select(
        "log_id",
        "outcome",
        F.when(accepted, F.col("email")).alias("subject"),
        F.when(accepted, F.col("_role")).alias("role"),
        F.when(accepted, expires).alias("expires_at"),
    )


def login_lockouts(auth_log: DataFrame, account: DataFrame, failures: int = 3) -> DataFrame:
    """Streaks of at least `failures` failed logins of one address, which only a success ends.

    Every failure is marked with the last success before it, so a streak is a plain group
    that is counted before it is shuffled, also for an address under attack.
    """
    decided = decide_logins(auth_log, account).where(F.col("outcome") != "malformed").drop("_role")
    attempts = materialize(decided, "login-attempts")
    order = ["logged_at", "log_id"]
    success = F.when(F.col("outcome") == "accepted", F.struct(*order))
    marked = latest_before(attempts, ["email"], order, success, "after").where(F.col("outcome") == "bad_credentials")
    streaks = (
        marked.groupBy("email", "after")
        .agg(
            F.min_by("log_id", F.struct(*order)).alias("first_log_id"),
            F.count(F.lit(1)).alias("failures"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
        )
        .where(F.col("failures") >= failures)
    )
    known = account.select("email").distinct().withColumn("_known", F.lit(True))
    return streaks.join(known, "email", "left").select(
        "email", "first_log_id", "failures", "first_at", "last_at", F.coalesce("_known", F.lit(False)).alias("known")
    )


def classify_access(entries: DataFrame, account: DataFrame) -> DataFrame:
    """Outcome of each token use, first applying wins:
    expired, no_subject, unknown_user, forbidden, allowed.

    A token is valid through the whole second it expires in. The role comes
    from the account table, never from the token.
    """
    uses = entries.where(F.col("route") != LOGIN_ROUTE).select(
        "log_id",
        "route",
        F.col("email").alias("subject"),
        (F.col("route") == ADMIN_ROUTE).alias("needs_admin"),
        "token_expires_at",
        "logged_at",
    )
    roles = accounts_by_email(account).select(
        F.col("email").alias("subject"), "role", F.lit(True).alias("_found")
    )
    matched = uses.join(roles, "subject", "left")
    expired = F.col("token_expires_at").isNull() | (
        whole_second(F.col("token_expires_at")) < whole_second(F.col("logged_at"))
    )
    outcome = (
        F.when(expired, "expired")
        .when(F.col("subject").isNull() | (F.col("subject") == ""), "no_subject")
        .when(F.col("_found").isNull(), "unknown_user")
        .when(F.col("needs_admin") & ~F.col("role").eqNullSafe(schemas.ADMIN_ROLE), "forbidden")
        .otherwise("allowed")
    )
    return matched.select("log_id", "route", "subject", "needs_admin", outcome.alias("outcome"), "role")


def access_audit(auth_log: DataFrame, account: DataFrame) -> DataFrame:
    return classify_access(auth_entries(auth_log.where(F.col("route") != LOGIN_ROUTE)), account)


# Expected-result SQL (DuckDB) over views named like the tables.
EMAIL_VALID_SQL = r"""(email IS NOT NULL
  AND len(string_split(email, '@')) = 2
  AND regexp_matches(split_part(email, '@', 1), '^[^\pZ\p{Cc}()<>\[\]:;,"\\]{1,64}$')
  AND NOT starts_with(split_part(email, '@', 1), '.')
  AND NOT ends_with(split_part(email, '@', 1), '.')
  AND strpos(split_part(email, '@', 1), '..') = 0
  AND regexp_matches(split_part(email, '@', 2),
        '^[A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?(\.[A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?)+$')
  AND regexp_matches(split_part(email, '@', 2), '\.[A-Za-z][^.]*$'))"""

EMAIL_NORMALIZED_SQL = (
    "CASE WHEN coalesce("
    + EMAIL_VALID_SQL
    + ", false) THEN split_part(email, '@', 1) || '@' || lower(split_part(email, '@', 2)) END"
)

EMAIL_VALIDATE_SQL = (
    "SELECT request_id, email, coalesce("
    + EMAIL_VALID_SQL
    + ", false) AS valid, "
    + EMAIL_NORMALIZED_SQL
    + " AS normalized FROM (SELECT DISTINCT * FROM signup)"
)

PASSWORD_POLICY_SQL = """
SELECT request_id, password_length, coalesce(password_length >= 6, false) AS ok
FROM (SELECT DISTINCT * FROM signup)
"""

SIGNUPS_NEW_SQL = (
    "SELECT request_id, normalized AS email FROM ("
    + EMAIL_VALIDATE_SQL
    + ") v WHERE valid AND normalized NOT IN (SELECT email FROM account WHERE email IS NOT NULL)"
)

SIGNUP_FIRST_WINS_SQL = (
    "WITH v AS (SELECT request_id, requested_at, "
    + EMAIL_NORMALIZED_SQL
    + """ AS email FROM (SELECT DISTINCT * FROM signup)),
f AS (SELECT email, arg_min(request_id, (requested_at, request_id)) AS rid
      FROM v WHERE email IS NOT NULL AND length(email) <= 100 GROUP BY email)
SELECT v.request_id, v.email, v.request_id IN (SELECT rid FROM f) AS is_first
FROM v WHERE v.email IS NOT NULL
"""
)

ACCOUNT_BY_EMAIL_SQL = """
SELECT email, arg_min(role, user_id) AS role, min(user_id) AS user_id
FROM account WHERE email IS NOT NULL GROUP BY email
"""

USER_PROFILE_SQL = (
    "SELECT email, role FROM (" + ACCOUNT_BY_EMAIL_SQL + ") a WHERE email = {email_literal}"
)

ADMIN_USERS_SQL = "SELECT user_id, email FROM account WHERE role = 'admin'"

LOGIN_RESOLVE_SQL = (
    "WITH l AS (SELECT log_id, email AS raw, password_ok, logged_at, "
    + EMAIL_NORMALIZED_SQL
    + """ AS email FROM (SELECT DISTINCT * FROM auth_log) WHERE route = '/auth/login'),
a AS ("""
    + ACCOUNT_BY_EMAIL_SQL
    + """),
o AS (SELECT l.*, a.role, a.email AS found,
        CASE WHEN l.raw IS NULL OR l.password_ok IS NULL OR l.email IS NULL THEN 'malformed'
             WHEN a.email IS NULL OR NOT l.password_ok THEN 'bad_credentials'
             ELSE 'accepted' END AS outcome
      FROM l LEFT JOIN a ON a.email = l.email)
SELECT log_id, outcome,
       CASE WHEN outcome = 'accepted' THEN email END AS subject,
       CASE WHEN outcome = 'accepted' THEN role END AS role,
       CASE WHEN outcome = 'accepted' THEN logged_at + INTERVAL 60 MINUTE END AS expires_at
FROM o
"""
)

LOGIN_LOCKOUTS_SQL = (
    "WITH d AS ("
    + LOGIN_RESOLVE_SQL
    + "), l AS (SELECT DISTINCT log_id, logged_at, "
    + EMAIL_NORMALIZED_SQL
    + """ AS email FROM auth_log),
o AS (SELECT log_id, logged_at, email, outcome,
        count(*) FILTER (WHERE outcome = 'accepted') OVER (PARTITION BY email ORDER BY logged_at, log_id) AS streak
      FROM d JOIN l USING (log_id) WHERE outcome <> 'malformed')
SELECT email, arg_min(log_id, (logged_at, log_id)) AS first_log_id, count(*) AS failures,
       min(logged_at) AS first_at, max(logged_at) AS last_at, email IN (SELECT email FROM account) AS known
FROM o WHERE outcome = 'bad_credentials' GROUP BY email, streak HAVING count(*) >= 3
"""
)

ACCESS_AUDIT_SQL = (
    """
WITH u AS (SELECT * FROM (SELECT DISTINCT * FROM auth_log) WHERE route <> '/auth/login'),
a AS ("""
    + ACCOUNT_BY_EMAIL_SQL
    + """)
SELECT u.log_id, u.route, u.email AS subject, u.route = '/auth/register/admin' AS needs_admin,
  CASE WHEN u.token_expires_at IS NULL
            OR date_trunc('second', u.token_expires_at) < date_trunc('second', u.logged_at) THEN 'expired'
       WHEN u.email IS NULL OR u.email = '' THEN 'no_subject'
       WHEN a.email IS NULL THEN 'unknown_user'
       WHEN u.route = '/auth/register/admin' AND a.role IS DISTINCT FROM 'admin' THEN 'forbidden'
       ELSE 'allowed' END AS outcome,
  a.role
FROM u LEFT JOIN a ON a.email = u.email
"""
)

USER_PROFILE_SQL = "SELECT email, role FROM (" + ACCOUNT_BY_EMAIL_SQL + ") a WHERE email = '{email}'"

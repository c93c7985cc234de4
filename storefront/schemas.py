"""Declared schemas of the shop's tables.

Stored tables are exports of the shop's relational database; request and log
tables are raw request bodies and click logs as they arrive. Types are fixed
here and never inferred: keys are BIGINT, money DECIMAL(10,2), quantities INT
and times TIMESTAMP_NTZ holding UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = T.LongType()
MONEY = T.DecimalType(10, 2)
TEXT = T.StringType()
TIME = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


GENRE = _struct(("genre_id", KEY), ("name", TEXT))
ARTIST = _struct(("artist_id", KEY), ("name", TEXT))
ALBUM = _struct(("album_id", KEY), ("title", TEXT), ("artist_id", KEY))
TRACK = _struct(
    ("track_id", KEY),
    ("name", TEXT),
    ("album_id", KEY),
    ("genre_id", KEY),
    ("unit_price", MONEY),
)
SHOPPER = _struct(
    ("customer_id", KEY), ("first_name", TEXT), ("last_name", TEXT), ("email", TEXT)
)
ACCOUNT = _struct(
    ("user_id", KEY),
    ("email", TEXT),
    ("password_hash", TEXT),
    ("role", TEXT),
    ("created_at", TIME),
)
INVOICE = _struct(
    ("invoice_id", KEY), ("customer_id", KEY), ("invoice_date", TIME), ("total", MONEY)
)
INVOICE_LINE = _struct(
    ("invoice_line_id", KEY),
    ("invoice_id", KEY),
    ("track_id", KEY),
    ("unit_price", MONEY),
    ("quantity", T.IntegerType()),
)
PURCHASE_REQUEST = _struct(
    ("request_id", KEY),
    ("customer_id", KEY),
    ("track_ids", T.ArrayType(KEY, True)),
    ("requested_at", TIME),
)
SIGNUP = _struct(
    ("request_id", KEY),
    ("email", TEXT),
    ("password_hash", TEXT),
    ("password_length", T.IntegerType()),
    ("role", TEXT),
    ("actor_email", TEXT),
    ("requested_at", TIME),
)
AUTH_LOG = _struct(
    ("log_id", KEY),
    ("route", TEXT),
    ("email", TEXT),
    ("password_ok", T.BooleanType()),
    ("token_expires_at", TIME),
    ("logged_at", TIME),
)
SHOP_EVENT = _struct(
    ("event_id", KEY),
    ("session_id", KEY),
    ("ts", TIME),
    ("action", TEXT),
    ("track_id", KEY),
    ("query", TEXT),
)
API_CALL = _struct(
    ("call_id", KEY),
    ("route", TEXT),
    ("subject", TEXT),
    ("body", TEXT),
    ("received_at", TIME),
)

# The eight stored tables of the shop database, in dependency order.
STORED_TABLES: dict[str, T.StructType] = {
    "artist": ARTIST,
    "album": ALBUM,
    "genre": GENRE,
    "track": TRACK,
    "shopper": SHOPPER,
    "account": ACCOUNT,
    "invoice": INVOICE,
    "invoice_line": INVOICE_LINE,
}

# Raw request and click logs; file order is arrival order.
LOG_TABLES: dict[str, T.StructType] = {
    "purchase_request": PURCHASE_REQUEST,
    "signup": SIGNUP,
    "auth_log": AUTH_LOG,
    "shop_event": SHOP_EVENT,
    "api_call": API_CALL,
}

ALL_TABLES: dict[str, T.StructType] = {**STORED_TABLES, **LOG_TABLES}

# Primary key (first column) of every stored table.
PRIMARY_KEYS: dict[str, str] = {
    name: schema.fields[0].name for name, schema in STORED_TABLES.items()
}

# Declared maximum lengths of text columns, in characters.
MAX_LENGTHS: list[tuple[str, str, int]] = [
    ("artist", "name", 120),
    ("album", "title", 160),
    ("genre", "name", 120),
    ("track", "name", 200),
    ("shopper", "first_name", 40),
    ("shopper", "last_name", 20),
    ("shopper", "email", 60),
    ("account", "email", 100),
    ("account", "password_hash", 255),
    ("account", "role", 20),
]

# Columns declared NOT NULL beyond the primary keys.
REQUIRED_COLUMNS: list[tuple[str, str]] = [
    ("account", "email"),
    ("account", "password_hash"),
]

# Money columns declared numeric(10,2).
MONEY_COLUMNS: list[tuple[str, str]] = [
    ("track", "unit_price"),
    ("invoice", "total"),
    ("invoice_line", "unit_price"),
]

# The largest amount a numeric(10,2) column holds.
MAX_MONEY = "99999999.99"

# Declared foreign keys: (child table, column, parent table, parent key).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("album", "artist_id", "artist", "artist_id"),
    ("track", "album_id", "album", "album_id"),
    ("track", "genre_id", "genre", "genre_id"),
    ("invoice", "customer_id", "shopper", "customer_id"),
    ("invoice_line", "invoice_id", "invoice", "invoice_id"),
    ("invoice_line", "track_id", "track", "track_id"),
]

# Longest text the account table accepts for an email and a role.
ACCOUNT_EMAIL_MAX = 100
ACCOUNT_ROLE_MAX = 20

# Role every public sign-up receives, and the role that grants admin actions.
DEFAULT_ROLE = "usuario"
ADMIN_ROLE = "admin"

# Lifetime of an access token, in minutes.
TOKEN_MINUTES = 60

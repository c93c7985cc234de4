"""Compare a DataFrame with DuckDB SQL over the same Parquet tables, as multisets of rows."""

import datetime
import os
from decimal import Decimal

import duckdb


def _canon(value):
    if value is None:
        return "<null>"
    if hasattr(value, "asDict"):
        return _canon(value.asDict())
    if isinstance(value, dict):
        return "{" + ",".join(f"{k}:{_canon(v)}" for k, v in value.items()) + "}"
    if isinstance(value, (list, tuple)):
        return "[" + ",".join(_canon(v) for v in value) + "]"
    if isinstance(value, (float, Decimal)):
        return f"{value:.6f}"
    if isinstance(value, (datetime.datetime, datetime.date)):
        return value.isoformat()
    return str(value)


def duck_rows(sql, tables_dir):
    con = duckdb.connect()
    for name in sorted(os.listdir(tables_dir)):
        if name.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{name}')"
            )
    rows = con.execute(sql).fetchall()
    columns = [d[0] for d in con.description]
    return columns, rows


def assert_same(df, sql, tables_dir):
    columns, expected = duck_rows(sql, tables_dir)
    assert df.columns == columns
    got = sorted(tuple(_canon(v) for v in r) for r in df.collect())
    want = sorted(tuple(_canon(v) for v in r) for r in expected)
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set][:3]
        extra = [r for r in got if r not in want_set][:3]
        raise AssertionError(f"{len(got)} rows vs {len(want)}; missing {missing} extra {extra}")

"""Data-quality jobs over the stored tables: each returns the offending rows.

Column rules (maximum length, not null, decimal range) are checked in one scan
per table: every rule becomes a conditional struct, the structs of a row are
gathered into an array, nulls are dropped and the rest exploded. Orphan keys
are anti joins against the parent keys; duplicate keys are grouped counts with
a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront import schemas
from storefront.functions.rows import union_all

MAX_LENGTH = "max_length"
NOT_NULL = "not_null"
DECIMAL_RANGE = "decimal_range"

# Record shapes of the API and their required fields, per stored table.
SHAPES: list[tuple[str, str, list[str]]] = [
    ("artist", "artist", ["artist_id"]),
    ("genre", "genre", ["genre_id"]),
    ("track", "track", ["track_id", "name", "unit_price"]),
    ("customer", "shopper", ["customer_id", "first_name", "last_name", "email"]),
    ("invoice", "invoice", ["invoice_id", "customer_id", "invoice_date", "total"]),
]


def _rules_by_table() -> dict[str, list[tuple[str, str, F.Column]]]:
    """table -> [(column, rule, violation condition)]."""
    rules: dict[str, list[tuple[str, str, F.Column]]] = {}
    for table, column, limit in schemas.MAX_LENGTHS:
        rules.setdefault(table, []).append((column, MAX_LENGTH, F.length(column) > limit))
    for table, column in schemas.REQUIRED_COLUMNS:
        rules.setdefault(table, []).append((column, NOT_NULL, F.col(column).isNull()))
    bound = F.lit(schemas.MAX_MONEY).cast("decimal(10,2)")
    for table, column in schemas.MONEY_COLUMNS:
        rules.setdefault(table, []).append((column, DECIMAL_RANGE, F.abs(F.col(column)) > bound))
    return rules


def column_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per broken (row, column, rule): table_name, row_key, column_name, rule, value."""
    parts = []
    for table, rules in _rules_by_table().items():
        key = schemas.PRIMARY_KEYS[table]
        hits = F.array_compact(
            F.array(
                *[
                    F.when(
                        F.coalesce(cond, F.lit(False)),
                        F.struct(
                            F.lit(column).alias("column_name"),
                            F.lit(rule).alias("rule"),
                            F.col(column).cast("string").alias("value"),
                        ),
                    )
                    for column, rule, cond in rules
                ]
            )
        )
        parts.append(
            tables[table]
            .select(F.col(key).alias("row_key"), F.explode(hits).alias("v"))
            .select(
                F.lit(table).alias("table_name"),
                "row_key",
                F.col("v.column_name").alias("column_name"),
                F.col("v.rule").alias("rule"),
                F.col("v.value").alias("value"),
            )
        )
    return union_all(parts)


def orphan_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Children whose non-null foreign key matches no parent key."""
    parts = []
    for child, column, parent, parent_key in schemas.FOREIGN_KEYS:
        key = schemas.PRIMARY_KEYS[child]
        parents = tables[parent].select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull())
        parts.append(
            tables[child]
            .where(F.col(column).isNotNull())
            .join(parents, column, "left_anti")
            .select(
                F.lit(child).alias("table_name"),
                F.col(key).alias("row_key"),
                F.lit(column).alias("column_name"),
                F.col(column).cast("bigint").alias("value"),
            )
        )
    return union_all(parts)


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Values held by more than one row, for each primary key and the account email."""
    checked = [(t, k) for t, k in schemas.PRIMARY_KEYS.items()] + [("account", "email")]
    parts = [
        tables[table]
        .where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"),
            "rows",
        )
        for table, column in checked
    ]
    return union_all(parts)


def shape_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows lacking required fields of their API record shape; missing names sorted."""
    parts = []
    for shape, table, required in SHAPES:
        key = schemas.PRIMARY_KEYS[table]
        missing = F.array_compact(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in sorted(required)])
        )
        parts.append(
            tables[table]
            .select(F.lit(shape).alias("shape"), F.col(key).alias("row_key"), missing.alias("missing"))
            .where(F.size("missing") > 0)
        )
    return union_all(parts)


def invoice_total_mismatch(invoice: DataFrame, invoice_line: DataFrame) -> DataFrame:
    """Invoices whose stored total is null, or not the exact sum of their lines."""
    sums = invoice_line.where(F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(
        F.sum(F.col("unit_price") * F.col("quantity")).alias("_sum"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("unit_price").isNull() | F.col("quantity").isNull()).alias("_bad"),
    )
    joined = invoice.join(sums, "invoice_id", "left")
    lines_total = (
        F.when(F.col("_n").isNull(), F.lit(0))
        .when(F.col("_bad") == 0, F.col("_sum"))
        .cast("decimal(38,2)")
    )
    out = joined.select(
        "invoice_id",
        "total",
        lines_total.alias("lines_total"),
        F.coalesce("_n", F.lit(0)).alias("line_count"),
    )
    return out.where(
        F.col("total").isNull()
        | F.col("lines_total").isNull()
        | (F.col("total") != F.col("lines_total"))
    )


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Column violations, orphan keys and duplicate keys in one table."""
    columns = column_violations(tables).select(
        F.lit("column").alias("check"), "table_name", "column_name", "row_key", "value", F.col("rule").alias("detail")
    )
    orphans = orphan_keys(tables).select(
        F.lit("orphan").alias("check"),
        "table_name",
        "column_name",
        "row_key",
        F.col("value").cast("string").alias("value"),
        F.lit("missing_parent").alias("detail"),
    )
    duplicates = duplicate_keys(tables).select(
        F.lit("duplicate").alias("check"),
        "table_name",
        "column_name",
        F.lit(None).cast("bigint").alias("row_key"),
        "value",
        F.col("rows").cast("string").alias("detail"),
    )
    return union_all([columns, orphans, duplicates])


def write_quality_report(report: DataFrame, path: str) -> None:
    """Store the report as a Parquet table, one folder per check."""
    report.write.mode("overwrite").partitionBy("check").parquet(path)


# Expected-result SQL (DuckDB) over views named like the tables.
def _column_violations_sql() -> str:
    parts = []
    for table, column, limit in schemas.MAX_LENGTHS:
        key = schemas.PRIMARY_KEYS[table]
        parts.append(
            f"SELECT '{table}' AS table_name, {key} AS row_key, '{column}' AS column_name, "
            f"'max_length' AS rule, CAST({column} AS VARCHAR) AS value FROM {table} WHERE length({column}) > {limit}"
        )
    for table, column in schemas.REQUIRED_COLUMNS:
        key = schemas.PRIMARY_KEYS[table]
        parts.append(
            f"SELECT '{table}', {key}, '{column}', 'not_null', CAST(NULL AS VARCHAR) FROM {table} WHERE {column} IS NULL"
        )
    for table, column in schemas.MONEY_COLUMNS:
        key = schemas.PRIMARY_KEYS[table]
        parts.append(
            f"SELECT '{table}', {key}, '{column}', 'decimal_range', CAST({column} AS VARCHAR) FROM {table} "
            f"WHERE abs({column}) > {schemas.MAX_MONEY}"
        )
    return "\nUNION ALL\n".join(parts)


def _orphan_keys_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{child}' AS table_name, {schemas.PRIMARY_KEYS[child]} AS row_key, '{column}' AS column_name, "
        f"{column} AS value FROM {child} WHERE {column} IS NOT NULL "
        f"AND {column} NOT IN (SELECT {pkey} FROM {parent} WHERE {pkey} IS NOT NULL)"
        for child, column, parent, pkey in schemas.FOREIGN_KEYS
    )


def _duplicate_keys_sql() -> str:
    checked = list(schemas.PRIMARY_KEYS.items()) + [("account", "email")]
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({column} AS VARCHAR) AS value, "
        f"count(*) AS rows FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1"
        for table, column in checked
    )


def _shape_violations_sql() -> str:
    parts = []
    for shape, table, required in SHAPES:
        key = schemas.PRIMARY_KEYS[table]
        items = ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in sorted(required))
        parts.append(
            f"SELECT '{shape}' AS shape, {key} AS row_key, list_filter([{items}], lambda x: x IS NOT NULL) AS missing "
            f"FROM {table}"
        )
    return "SELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") WHERE len(missing) > 0"


COLUMN_VIOLATIONS_SQL = _column_violations_sql()
ORPHAN_KEYS_SQL = _orphan_keys_sql()
DUPLICATE_KEYS_SQL = _duplicate_keys_sql()
SHAPE_VIOLATIONS_SQL = _shape_violations_sql()

INVOICE_TOTAL_MISMATCH_SQL = """
WITH s AS (SELECT invoice_id, count(*) AS n, sum(unit_price * quantity) AS s,
                  count(*) FILTER (WHERE unit_price IS NULL OR quantity IS NULL) AS bad
           FROM invoice_line WHERE invoice_id IS NOT NULL GROUP BY invoice_id),
j AS (SELECT i.invoice_id, i.total,
             CAST(CASE WHEN s.n IS NULL THEN 0 WHEN s.bad = 0 THEN s.s END AS DECIMAL(38,2)) AS lines_total,
             coalesce(s.n, 0) AS line_count
      FROM invoice i LEFT JOIN s USING (invoice_id))
SELECT * FROM j WHERE total IS NULL OR lines_total IS NULL OR total <> lines_total
"""

QUALITY_REPORT_SQL = (
    "SELECT 'column' AS \"check\", table_name, column_name, row_key, value, rule AS detail FROM ("
    + COLUMN_VIOLATIONS_SQL
    + ")\nUNION ALL\nSELECT 'orphan', table_name, column_name, row_key, CAST(value AS VARCHAR), 'missing_parent' FROM ("
    + ORPHAN_KEYS_SQL
    + ")\nUNION ALL\nSELECT 'duplicate', table_name, column_name, CAST(NULL AS BIGINT), value, CAST(rows AS VARCHAR) FROM ("
    + DUPLICATE_KEYS_SQL
    + ")"
)

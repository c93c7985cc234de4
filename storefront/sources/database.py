"""The shop's relational database as a source and a sink, over JDBC.

Snapshots read each table in parallel: the primary key's range is asked from
the database first (one tiny aggregate query, pushed down), then Spark splits
that range into numPartitions strides and reads them concurrently. Rows are
cast to the declared schema and stored as Parquet, one folder per table, so
later jobs never touch the production database.

Exports append newly committed invoices and lines. JDBC appends are not
atomic across tables; the ledger's own batch store stays the system of record
and an export can be repeated for a batch after removing its rows downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront import schemas

# Tables and columns that the database names differently.
DATABASE_TABLES = {"shopper": "customer", "account": "users"}
DATABASE_COLUMNS = {("account", "password_hash"): "password"}


def _key_range(spark: SparkSession, url: str, table: str, key: str, props: dict[str, str]) -> tuple[int, int] | None:
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds", properties=props)
        .collect()[0]
    )
    if bounds["lo"] is None:
        return None
    return int(bounds["lo"]), int(bounds["hi"])


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    props: dict[str, str],
    num_partitions: int = 64,
    source_table: str | None = None,
) -> DataFrame:
    """Read one shop table in parallel key-range strides, typed to its declared schema."""
    declared = schemas.STORED_TABLES[table]
    key = schemas.PRIMARY_KEYS[table]
    name = source_table or DATABASE_TABLES.get(table, table)
    span = _key_range(spark, url, name, key, props)
    if span is None:
        return spark.createDataFrame([], declared)
    lo, hi = span
    raw = spark.read.jdbc(
        url,
        name,
        column=key,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=max(1, min(num_partitions, hi - lo + 1)),
        properties=props,
    )
    return typed_rows(raw, table)


def typed_rows(raw: DataFrame, table: str) -> DataFrame:
    """Rows as the database returns them, with the declared names and types of the shop table."""
    by_lower = {c.lower(): c for c in raw.columns}
    columns = []
    for field in schemas.STORED_TABLES[table].fields:
        stored = DATABASE_COLUMNS.get((table, field.name), field.name)
        columns.append(F.col(by_lower[stored]).cast(field.dataType).alias(field.name))
    return raw.select(*columns)


def snapshot_from_database(
    spark: SparkSession,
    url: str,
    out_dir: str,
    props: dict[str, str],
    num_partitions: int = 64,
    table_names: dict[str, str] | None = None,
) -> dict[str, str]:
    """Copy the eight shop tables to typed Parquet under out_dir; returns table -> path.

    table_names maps a shop table to its name in the database where it isn't the usual one.
    """
    written = {}
    for table in schemas.STORED_TABLES:
        source = (table_names or {}).get(table)
        frame = read_table_jdbc(spark, url, table, props, num_partitions, source)
        path = f"{out_dir.rstrip('/')}/{table}.parquet"
        frame.write.mode("overwrite").parquet(path)
        written[table] = path
    return written


def ledger_export(
    invoices: DataFrame,
    lines: DataFrame,
    url: str,
    props: dict[str, str],
    invoice_table: str = "invoice",
    line_table: str = "invoice_line",
) -> None:
    """Append new invoices, then their lines, to the relational database."""
    invoice_cols = [f.name for f in schemas.INVOICE.fields]
    line_cols = [f.name for f in schemas.INVOICE_LINE.fields]
    invoices.select(*invoice_cols).write.jdbc(url, invoice_table, mode="append", properties=props)
    lines.select(*line_cols).write.jdbc(url, line_table, mode="append", properties=props)

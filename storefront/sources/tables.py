"""Typed reads of the shop's Parquet tables.

Every table is read with its declared schema. The schemas of all its files are checked
first (footer reads in parallel, no data scan) so that a column that is absent, or stored
with another type in any file, fails loudly instead of being cast silently. An absent table reads as an empty
DataFrame of the declared schema, as a freshly created database would.
"""

from __future__ import annotations

from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront import schemas
from storefront.session import hadoop_path


class SchemaMismatch(ValueError):
    """A table lacks a declared column, or a file stores one with another type."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _table_exists(spark: SparkSession, base_dir: str, path: str) -> bool:
    """Look the table up as Spark would; a missing base folder is an error, not an empty shop."""
    files, where = hadoop_path(spark, path)
    if files.exists(where):
        return True
    if not files.exists(hadoop_path(spark, base_dir)[1]):
        raise FileNotFoundError(f"no folder of tables at {base_dir}")
    return False


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch when a declared column is absent or stored with another type."""
    stored = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{name} has no column {field.name}")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}.{field.name} is stored as {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def _stored_schema(spark: SparkSession, path: str, name: str) -> T.StructType:
    """The schema that all files of the table agree on."""
    try:
        return spark.read.option("mergeSchema", True).parquet(path).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE" in str(error.java_exception):
            raise SchemaMismatch(f"files of {name} store a column with different types") from error
        raise


def read_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read one table with its declared schema; empty when the file is absent."""
    declared = schema or schemas.ALL_TABLES[name]
    path = table_path(base_dir, name)
    if not _table_exists(spark, base_dir, path):
        return spark.createDataFrame([], declared)
    check_schema(_stored_schema(spark, path, name), declared, name)
    return spark.read.schema(declared).parquet(path)


class ShopTables:
    """Lazy, typed access to the shop tables stored under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def artist(self) -> DataFrame:
        return self.table("artist")

    @cached_property
    def album(self) -> DataFrame:
        return self.table("album")

    @cached_property
    def genre(self) -> DataFrame:
        return self.table("genre")

    @cached_property
    def track(self) -> DataFrame:
        return self.table("track")

    @cached_property
    def shopper(self) -> DataFrame:
        return self.table("shopper")

    @cached_property
    def account(self) -> DataFrame:
        return self.table("account")

    @cached_property
    def invoice(self) -> DataFrame:
        return self.table("invoice")

    @cached_property
    def invoice_line(self) -> DataFrame:
        return self.table("invoice_line")

    @cached_property
    def purchase_request(self) -> DataFrame:
        return self.table("purchase_request")

    @cached_property
    def signup(self) -> DataFrame:
        return self.table("signup")

    @cached_property
    def auth_log(self) -> DataFrame:
        return self.table("auth_log")

    @cached_property
    def shop_event(self) -> DataFrame:
        return self.table("shop_event")

    @cached_property
    def api_call(self) -> DataFrame:
        return self.table("api_call")

    def stored(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in schemas.STORED_TABLES}


def register_views(spark: SparkSession, base_dir: str, prefix: str = "") -> list[str]:
    """Register the eight stored tables as typed temporary views for later jobs."""
    names = []
    for name in schemas.STORED_TABLES:
        view = f"{prefix}{name}"
        read_table(spark, base_dir, name).createOrReplaceTempView(view)
        names.append(view)
    return names


def typed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of each stored table, read with its declared schema.

    Counts include repeated rows; an absent or empty table counts 0. The views
    are registered as a side effect so that later SQL jobs can use them.
    """
    register_views(spark, base_dir)
    counts = [
        read_table(spark, base_dir, name)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "rows")
        for name in schemas.STORED_TABLES
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


# Expected-result SQL (DuckDB) over views named like the tables.
TYPED_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM {name}" for name in schemas.STORED_TABLES
)

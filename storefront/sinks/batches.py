"""An append-only store of batches with all-or-nothing commits.

Each batch is one Spark write into its own folder ``batch-<id>``. Spark's file
committer publishes a ``_SUCCESS`` marker only when the whole job committed,
and readers list only folders holding that marker, so a failed or half-written
batch is never seen. Committing a batch id that already has its marker does
nothing, which makes a replay of a finished batch a no-op; a batch folder
without the marker is overwritten by the retry. Everything a batch produces
that must appear together goes into that one write (for instance an invoice
with its lines nested, and the batch's rejects in the same records).

This assumes one writer per store, which holds for a streaming query (one
active run per checkpoint) and for a scheduled batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "_SUCCESS"
PREFIX = "batch-"


class BatchStore:
    """Batches of records under one root folder; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def batch_path(self, batch_id: int) -> str:
        return f"{self.root}/{PREFIX}{int(batch_id):012d}"

    def is_committed(self, batch_id: int) -> bool:
        fs, marker = self._fs_path(f"{self.batch_path(batch_id)}/{MARKER}")
        return bool(fs.exists(marker))

    def committed(self) -> list[int]:
        """Ids of the batches whose commit finished, ascending."""
        fs, root = self._fs_path(self.root)
        if not fs.exists(root):
            return []
        ids = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(PREFIX):
                if fs.exists(status.getPath().suffix(f"/{MARKER}")):
                    ids.append(int(name[len(PREFIX):]))
        return sorted(ids)

    def commit(self, records: DataFrame, batch_id: int) -> bool:
        """Write one batch; returns False (and writes nothing) if it was committed before."""
        if self.is_committed(batch_id):
            return False
        records.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")).write.mode("overwrite").parquet(
            self.batch_path(batch_id)
        )
        return True

    def read(self, schema: T.StructType) -> DataFrame:
        """All committed records (with batch_id); empty of that schema when there are none."""
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        paths = [self.batch_path(b) for b in self.committed()]
        if not paths:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(*paths)

    def next_batch_id(self) -> int:
        done = self.committed()
        return (done[-1] + 1) if done else 0

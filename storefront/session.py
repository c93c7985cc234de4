"""Session-level helpers: the shared work folder and written stages.

Jobs that need scratch space (streams, stores, written stages) use the folder
the cluster names in ``spark.checkpoint.dir``, which is shared storage on a
cluster. Only a session that runs in one local process may leave it unset; it
then gets a temporary folder. Stages are removed when the process ends.
"""

from __future__ import annotations

import atexit
import contextlib
import tempfile
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints (spark.checkpoint.dir)."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir is not set; this job needs a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="storefront-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/storefront/{name}-{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, path: str):
    """(file system, path) as Spark itself resolves them."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def new_stage_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for a stage, removed when this process ends."""
    path = new_run_folder(spark, f"stage/{label}")
    _stages.append(hadoop_path(spark, path))
    return path


_stages: list[tuple] = []


@contextlib.contextmanager
def stages_removed_after(spark: SparkSession):
    """Remove the stages written inside the block when it ends.

    What the block computes from them must be written by then, to a folder made before it.
    """
    first = len(_stages)
    try:
        yield
    finally:
        for stage in _stages[first:]:
            _remove(*stage)
        del _stages[first:]


@atexit.register
def _remove_stages() -> None:
    for stage in _stages:
        _remove(*stage)


def _remove(files, path) -> None:
    with contextlib.suppress(Py4JError, OSError):  # the session may have ended before the process
        files.delete(path, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write df once as Parquet under the shared folder and read it back.

    Used for an intermediate result that several branches of a job consume:
    each branch then scans the written stage instead of recomputing its joins
    and shuffles, the plan stays small, and a lost executor re-reads the stage
    instead of replaying its lineage.
    """
    path = new_stage_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Row-level helpers for raw logs that may deliver a row more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def distinct_by_key(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """One row per key value; rows sharing a key are identical copies.

    Spark plans this as a hash aggregate with a map-side partial step, so even a
    key delivered millions of times collapses inside each input task before the
    shuffle.
    """
    cols = [keys] if isinstance(keys, str) else list(keys)
    return df.dropDuplicates(cols)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out

"""Look back along the events of a group, also when one group holds most events.

A window over a group puts all its events into one task. Here each group is cut into time
chunks. A window inside each chunk finds what lies close, and a window over one summary
row for each chunk finds what lies further back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(
    events: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: Column,
    to: str,
    chunk: str = "hour",
) -> DataFrame:
    """Add `to`: the latest non-null `value` of the group's events before each event.

    `order` names a timestamp and then columns that make it unique; the first event
    of a group gets null. Group columns must not be null.
    """
    keys = [*group, "_chunk"]
    marked = events.withColumns({"_chunk": F.date_trunc(chunk, order[0]), "_value": value})
    ends = marked.where(F.col("_value").isNotNull()).groupBy(*keys).agg(F.max_by("_value", F.struct(*order)).alias("_end"))
    chunks = marked.select(*keys).distinct().join(ends, keys, "left")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    far = F.last("_end", ignorenulls=True).over(earlier.partitionBy(*group).orderBy("_chunk"))
    near = F.last("_value", ignorenulls=True).over(earlier.partitionBy(*keys).orderBy(*order))
    carried = chunks.select(*keys, far.alias("_far"))
    return marked.withColumn("_near", near).join(carried, keys).select(*events.columns, F.coalesce("_near", "_far").alias(to))

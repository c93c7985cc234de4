"""Dense keys and running sums against a plain global numbering."""

import random

import pytest
from pyspark.sql import functions as F

from storefront.functions.ids import assign_dense_ids, running_offsets


@pytest.mark.parametrize("buckets", [1, 3, 16, 200])
def test_dense_ids_equal_global_numbering(spark, buckets):
    rng = random.Random(buckets)
    keys = rng.sample(range(1, 10**6), 300) + [10**15, 10**15 + 1, -5]
    df = spark.createDataFrame([(k, rng.randint(0, 4)) for k in keys], "k bigint, w int").repartition(7)
    numbered = assign_dense_ids(df, ["k"], "id", start=100, buckets=buckets)
    got = {r["k"]: r["id"] for r in numbered.collect()}
    assert got == {k: 100 + i for i, k in enumerate(sorted(keys), start=1)}
    sums = running_offsets(df, ["k"], "before", weight=F.col("w"), start=10, buckets=buckets)
    weights = {r["k"]: r["w"] for r in df.collect()}
    total, want = 10, {}
    for k in sorted(keys):
        want[k] = total
        total += weights[k]
    assert {r["k"]: r["before"] for r in sums.collect()} == want


def test_dense_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "k bigint")
    assert assign_dense_ids(df, ["k"], "id").count() == 0

"""Recommendations on small made-up sales."""

from storefront.operators import recommendations


def test_pairs_and_scores_are_dealt_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "TASK_ROWS", 5)
    sold = [(i, t) for i in range(6) for t in (1, 2, 3 + i % 2)]
    items = spark.createDataFrame(sold, "invoice_id bigint, track_id bigint")
    together = recommendations.bought_together(items)
    first = {r["track_id"]: (r["other_id"], r["together"]) for r in together.where("rank = 1").collect()}
    assert first == {1: (2, 6), 2: (1, 6), 3: (1, 3), 4: (1, 3)}
    owned = spark.createDataFrame([(7, 1), (7, 3), (8, 4)], "customer_id bigint, track_id bigint")
    found = recommendations.recommend(owned, together)
    assert sorted((r["customer_id"], r["rank"], r["track_id"], r["score"]) for r in found.collect()) == [
        (7, 1, 2, 9), (7, 2, 4, 3), (8, 1, 1, 3), (8, 2, 2, 3),
    ]
    # 18 pairs and at most 30 scores, 5 to a task.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(a#" in plan and ", 4), REPARTITION_BY_NUM" in plan
    assert "hashpartitioning(customer_id#" in plan and ", 6), REPARTITION_BY_NUM" in plan

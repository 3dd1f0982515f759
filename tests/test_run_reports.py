"""Reports about runs: labels they contradict, and test ids they lack."""

from __future__ import annotations

from commentlab.operators import metrics as mx
from commentlab.operators import predictions as pr


def test_misranked_shares_of_small_runs(spark):
    cells = [(1, "a", 1, 0.9), (1, "b", 0, 0.5), (1, "c", 1, 0.5), (1, "d", 0, 0.2), (2, "a", 1, 0.1), (2, "b", 0, 0.7), (3, "a", 1, 0.4)]
    long = spark.createDataFrame(cells, "run_id long, id string, y int, score double")
    got = {(r.run_id, r.id): r.miss for r in mx.misranked_shares(long, ["run_id"]).collect()}
    # The third run has one class only.
    assert got == {(1, "a"): 0.0, (1, "b"): 0.25, (1, "c"): 0.25, (1, "d"): 0.0, (2, "a"): 1.0, (2, "b"): 1.0}
    # A rising change of the scores changes nothing.
    raised = long.withColumn("score", long.score * long.score + 3)
    assert {(r.run_id, r.id): r.miss for r in mx.misranked_shares(raised, ["run_id"]).collect()} == got


def test_a_run_without_usable_scores_lacks_every_test_id(spark):
    scores = spark.createDataFrame([(1, "test", "a"), (1, "dev", "z")], "run_id long, split string, id string")
    ids = spark.createDataFrame([("a",), ("b",)], "id string")
    runs = spark.createDataFrame([(1,), (2,), (2,)], "run_id long")
    got = {tuple(r) for r in pr.missing_test_ids(scores, ids, runs).select("run_id", "id").collect()}
    assert got == {(1, "b"), (2, "a"), (2, "b")}
    assert {tuple(r) for r in pr.missing_test_ids(scores, ids).collect()} == {(1, "b")}

"""Estimating jobs against exact answers, within their stated error bounds."""

from __future__ import annotations

import math

import pytest

from commentlab.operators import metrics, predictions
from commentlab.plans import metric_jobs, vocab_jobs
from commentlab.plans.common import CORPUS_CTE
from datasets import data_root
from oracle import duck

ROOTS = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", ROOTS)
def test_distinct_tokens_within_two_percent(spark, scale):
    root = data_root(scale)
    got = {r["split"]: r["distinct"] for r in vocab_jobs.approx_distinct_tokens(spark, root).collect()}
    want = dict(duck(root).execute(vocab_jobs.APPROX_DISTINCT_TOKENS_SQL).fetchall())
    assert set(got) == set(want)
    for split, exact in want.items():
        assert abs(got[split] - exact) <= 0.02 * exact


@pytest.mark.parametrize("scale", ROOTS)
def test_top_tokens_bounds(spark, scale):
    root = data_root(scale)
    got = {r["token"]: r["n"] for r in vocab_jobs.approx_top_tokens(spark, root).collect()}
    con = duck(root)
    exact = dict(con.execute(f"WITH {CORPUS_CTE} SELECT token, n FROM token_counts").fetchall())
    total = sum(exact.values())
    assert len(got) <= 100
    for token, n in got.items():
        assert abs(n - exact[token]) <= 0.001 * total
    ranked = sorted(exact.values(), reverse=True)
    hundredth = ranked[99] if len(ranked) >= 100 else 0
    must = {t for t, n in exact.items() if n > hundredth + 0.002 * total}
    assert must <= set(got)


@pytest.mark.parametrize("scale", ROOTS)
def test_binned_auc_close_to_exact(spark, scale):
    root = data_root(scale)
    got = {(r["run_id"], r["label"]): r["auc"] for r in metric_jobs.approx_auc_binned(spark, root).collect()}
    exact = {
        (r["run_id"], r["label"]): r["auc"] for r in metric_jobs.roc_auc(spark, root).collect()
    }
    assert set(got) == set(exact)
    for key, value in exact.items():
        if value is None:
            assert got[key] is None
        else:
            assert abs(got[key] - value) <= max(0.01, 0.01 * value)


@pytest.mark.parametrize("scale", ROOTS)
def test_score_quantiles_rank_bounds(spark, scale):
    root = data_root(scale)
    con = duck(root)
    from commentlab.plans.prediction_jobs import SCORES_CTE

    scores = {}
    for run_id, label, score in con.execute(
        f"WITH {SCORES_CTE} SELECT run_id, label, score FROM scores WHERE split = 'test'"
    ).fetchall():
        scores.setdefault((run_id, label), []).append(score)
    rows = metric_jobs.approx_score_quantiles(spark, root).collect()
    assert {(r["run_id"], r["label"]) for r in rows} == set(scores)
    for r in rows:
        values = sorted(scores[(r["run_id"], r["label"])])
        n = len(values)
        assert r["n"] == n
        for q, name in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            v = r[name]
            assert v in values
            target = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.001 * n <= target <= hi + 0.001 * n


def test_binned_auc_tells_crowded_scores_apart(spark):
    rows = spark.range(20_000).selectExpr("1 as g", "id * 1e-9 as score", "cast(id >= 10000 as int) as y")
    assert metrics.binned_roc_auc(rows, ["g"]).first()["auc"] == pytest.approx(1, abs=0.001)


def test_runs_without_test_rows_lack_every_test_id(spark):
    scores = spark.createDataFrame(
        [(1, "test", "a"), (2, "dev", "x")], "run_id long, split string, id string"
    )
    ids = spark.createDataFrame([("a",), ("b",)], "id string")
    got = {(r["run_id"], r["id"]) for r in predictions.missing_test_ids(scores, ids).collect()}
    assert got == {(1, "b"), (2, "a"), (2, "b")}

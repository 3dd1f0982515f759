"""Stacked score files: validation, long form, thresholds and alignment."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlab.schema import ID, LABELS

RUN_KEY = ("run_id", "split", ID)
RUN_INFO = ("run_id", "model", "fold", "split", ID)
# Score rows per partition.  Each becomes a row per label, and a task sorts or
# groups all of its partition's rows, so this bounds a task's memory.
PLACED_ROWS = 250_000


def placed_by_id(scores: DataFrame) -> DataFrame:
    """``scores`` with all rows of an id in one partition; more rows make more partitions, not larger ones."""
    least = scores.sparkSession.sparkContext.defaultParallelism
    return scores.repartition(max(least, -(-scores.count() // PLACED_ROWS)), ID)


def _resolve_conflicts(scores: DataFrame, labels: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Exact repeats collapse; a run, split and id with differing rows is rejected whole."""
    values = [c for c in scores.columns if c not in RUN_KEY]
    equal = lambda c: F.min(c).eqNullSafe(F.max(c)) & F.count(c).isin(F.lit(0), F.count(F.lit(1)))
    # Rows are placed by id alone, so that later groups of an id need no other shuffle.
    verdicts = placed_by_id(scores).groupBy(*RUN_KEY).agg(
        reduce(and_, map(equal, values)).alias("_same"), *[F.max(c).alias(c) for c in values]
    )
    kept = verdicts.filter("_same").select("run_id", "model", "fold", "split", ID, *labels)
    conflicts = scores.join(verdicts.filter("not _same").select(*RUN_KEY), list(RUN_KEY), "left_semi").distinct()
    return kept, conflicts


def _cell_reason(score: F.Column) -> F.Column:
    return (
        F.when(score.isNull(), F.lit("null_score"))
        .when(F.isnan(score), F.lit("nan_score"))
        .when((score < 0) | (score > 1), F.lit("score_out_of_range"))
    )


def wide_to_long(wide: DataFrame, labels: Sequence[str], keep: Sequence[str], value: str = "score") -> DataFrame:
    """Turn label columns into ``(label, <value>)`` rows, which stay in their partitions."""
    cells = [F.struct(F.lit(l).alias("label"), F.col(l).alias(value)) for l in labels]
    return wide.select(*keep, F.inline(F.array(*cells)))


def ingest_scores(scores: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Long ``(run_id, model, fold, split, id, label, score)`` rows of usable cells."""
    kept, _ = _resolve_conflicts(scores, labels)
    long = wide_to_long(kept, labels, RUN_INFO)
    return long.filter(_cell_reason(F.col("score")).isNull())


def usable_wide_scores(scores: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Wide rows after conflict rejection, unusable cells set to null."""
    kept, _ = _resolve_conflicts(scores, labels)
    return kept.select(
        *RUN_INFO,
        *[F.when(_cell_reason(F.col(l)).isNull(), F.col(l)).alias(l) for l in labels],
    )


def rejected_scores(scores: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Quarantine: ``(run_id, model, fold, split, id, label, score, reason)``.

    Conflicting rows appear once per label with reason ``conflicting_rows``.
    """
    kept, conflicts = _resolve_conflicts(scores, labels)
    long = wide_to_long(kept, labels, RUN_INFO)
    bad_cells = long.withColumn("reason", _cell_reason(F.col("score"))).filter(
        F.col("reason").isNotNull()
    )
    conflict_cells = wide_to_long(conflicts, labels, RUN_INFO).withColumn(
        "reason", F.lit("conflicting_rows")
    )
    return bad_cells.unionByName(conflict_cells)


def missing_test_ids(long_scores: DataFrame, test_ids: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """``(run_id, id)`` for each run and each test id it has no score for.

    ``runs`` holds the ``run_id`` of all runs, those without any usable score
    included; without it, the runs of ``long_scores`` are reported.

    Each test id carries the set of runs that scored it (bounded by the number
    of runs); the missing runs are the complement, so no runs-by-ids product
    is ever formed.
    """
    test = long_scores.filter(F.col("split") == "test")
    known = long_scores if runs is None else runs
    names = sorted(r["run_id"] for r in known.select("run_id").distinct().collect())
    scored = test.groupBy(ID).agg(F.collect_set("run_id").alias("_runs"))
    all_runs = F.array(*[F.lit(r).cast("long") for r in names]) if names else F.array().cast("array<bigint>")
    joined = test_ids.select(ID).distinct().join(scored, ID, "left")
    missing = F.array_except(all_runs, F.coalesce(F.col("_runs"), F.array().cast("array<bigint>")))
    return joined.select(F.explode(missing).alias("run_id"), ID)


def constant_test_scores(long_scores: DataFrame) -> DataFrame:
    """``(run_id, label, score)`` for run and label pairs whose test scores never vary."""
    test = long_scores.filter(F.col("split") == "test")
    stats = test.groupBy("run_id", "label").agg(F.min("score").alias("lo"), F.max("score").alias("hi"))
    return stats.filter(F.col("lo") == F.col("hi")).select("run_id", "label", F.col("lo").alias("score"))


def threshold_scores(long_scores: DataFrame, cut: float = 0.5, inclusive: bool = False) -> DataFrame:
    """Add ``pred``: 1 when score > cut (>= when inclusive), else 0."""
    above = F.col("score") >= cut if inclusive else F.col("score") > cut
    return long_scores.withColumn("pred", above.cast("int"))


def align_predictions(long_test: DataFrame, runs: Sequence[int]) -> DataFrame:
    """``(label, id, scores)`` for ids every run in ``runs`` scored, scores in run order.

    Each group holds at most one score per run, so groups are bounded by the
    number of runs.
    """
    grouped = long_test.groupBy("label", ID).agg(
        F.sort_array(F.collect_list(F.struct("run_id", "score"))).alias("_s")
    )
    complete = grouped.filter(F.size("_s") == len(runs))
    return complete.select("label", ID, F.transform("_s", lambda x: x["score"]).alias("scores"))


def incomplete_ids(long_test: DataFrame, runs: Sequence[int]) -> DataFrame:
    """``(label, id, n_runs)`` for ids some run left without a usable score."""
    grouped = long_test.groupBy("label", ID).agg(F.count(F.lit(1)).alias("n_runs"))
    return grouped.filter(F.col("n_runs") < len(runs))


def long_to_wide(long_scores: DataFrame, key: Sequence[str], labels: Sequence[str] = LABELS) -> DataFrame:
    """One row per ``key`` with a score column per label (null where absent)."""
    return long_scores.groupBy(*key).agg(
        *[F.max(F.when(F.col("label") == l, F.col("score"))).alias(l) for l in labels]
    )

"""Evaluation metrics over long ``(..., id, label, y, score)`` rows.

Exact ROC AUC needs, for every score, the number of negatives scored lower.
That running sum is computed over the distinct scores of each group with the
distributed prefix sum, so a run holding most of the rows is still split
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentlab.operators.ordering import grouped_prefix_sums
from commentlab.schema import ID, LABELS

EPS = 1e-7


def roc_auc(long: DataFrame, by: Sequence[str]) -> DataFrame:
    """``(*by, positives, negatives, auc)``: ties count half, null with one class."""
    by = list(by)
    per_score = long.groupBy(*by, "score").agg(
        F.sum(F.col("y")).cast("long").alias("pos"),
        F.sum(1 - F.col("y")).cast("long").alias("neg"),
    )
    scanned = grouped_prefix_sums(per_score, by, ["score"], ["neg"])
    agg = scanned.groupBy(*by).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("before_neg") + 0.5 * F.col("neg"))).alias("_wins"),
    )
    return agg.select(
        *by,
        "positives",
        "negatives",
        F.try_divide(F.col("_wins"), F.col("positives").cast("double") * F.col("negatives")).alias("auc"),
    )


def misranked_shares(long: DataFrame, by: Sequence[str]) -> DataFrame:
    """The rows of groups with both classes, with ``miss``: the share of the group's
    rows of the other class that lie on the wrong side of the row's score.

    For ``y`` 1 those are the higher ones, for ``y`` 0 the lower ones; equal scores
    count half.  Within a group the mean over either class is 1 - AUC.
    """
    by = list(by)
    per_score = long.groupBy(*by, "score").agg(
        F.sum("y").cast("long").alias("pos"), F.sum(1 - F.col("y")).cast("long").alias("neg")
    )
    scanned = grouped_prefix_sums(per_score, by, ["score"], ["pos", "neg"])
    totals = per_score.groupBy(*by).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    higher = F.col("negatives") - F.col("before_neg") - F.col("neg") / 2
    lower = F.col("before_pos") + F.col("pos") / 2
    shares = (
        scanned.join(totals.filter("positives > 0 and negatives > 0"), by)
        .select(*by, "score", (higher / F.col("negatives")).alias("_if_1"), (lower / F.col("positives")).alias("_if_0"))
    )
    miss = F.when(F.col("y") == 1, F.col("_if_1")).otherwise(F.col("_if_0"))
    return long.join(shares, [*by, "score"]).withColumn("miss", miss).drop("_if_1", "_if_0")


def best_f1_cuts(long: DataFrame, by: Sequence[str], usual: float = 0.5) -> DataFrame:
    """``(*by, positives, cut, best_f1, half_f1)``: the score from which on to predict 1.

    ``cut`` gives the best F1 of all scores in the group, the highest one on a
    tie, and is null without positives.  ``half_f1`` is the F1 of predicting 1
    above ``usual``.  An undefined F1 is 0.
    """
    by = list(by)
    per_score = long.groupBy(*by, "score").agg(F.sum("y").cast("long").alias("pos"), F.count(F.lit(1)).alias("n"))
    scanned = grouped_prefix_sums(per_score, by, ["score"], ["pos", "n"])
    above = F.col("score") > usual
    totals = per_score.groupBy(*by).agg(
        F.sum("pos").alias("positives"),
        F.sum("n").alias("_rows"),
        F.coalesce(F.sum(F.when(above, F.col("pos"))), F.lit(0)).alias("_hits"),
        F.coalesce(F.sum(F.when(above, F.col("n"))), F.lit(0)).alias("_predicted"),
    )

    def f1(hits, predicted):
        return F.coalesce(F.try_divide(2.0 * hits, predicted + F.col("positives")), F.lit(0.0))

    at_score = f1(F.col("positives") - F.col("before_pos"), F.col("_rows") - F.col("before_n"))
    best = (
        scanned.join(totals, by)
        .groupBy(*by)
        .agg(F.max(F.when(F.col("positives") > 0, F.struct(at_score.alias("f1"), "score"))).alias("_best"))
    )
    return totals.join(best, by).select(
        *by,
        "positives",
        F.col("_best.score").alias("cut"),
        F.col("_best.f1").alias("best_f1"),
        f1(F.col("_hits"), F.col("_predicted")).alias("half_f1"),
    )


def binned_roc_auc(long: DataFrame, by: Sequence[str], bits: int = 10) -> DataFrame:
    """AUC from a score histogram of ``2 ** bits`` bins, whose edges are quantiles of
    each group's scores, so that scores crowded into a narrow range are told apart.

    Pairs in one bin count half.  The smallest score is an edge, so hard 0/1
    scores come out exact.  A group's histogram has at most ``2 ** bits`` rows,
    which bounds its window.
    """
    by = list(by)
    n = 2**bits - 1
    edges = long.groupBy(*by).agg(
        F.percentile_approx("score", [k / n for k in range(n)], 10 * n).alias("_edges")
    )
    # Binary search for the number of edges below the score.
    b = F.aggregate(
        F.array(*[F.lit(2**k) for k in reversed(range(bits))]),
        F.lit(0),
        lambda at, step: F.when(F.get("_edges", at + step - 1) < F.col("score"), at + step).otherwise(at),
    )
    hist = long.join(edges, by).groupBy(*by, b.alias("bin")).agg(
        F.sum("y").cast("long").alias("pos"), F.sum(1 - F.col("y")).cast("long").alias("neg")
    )
    w = Window.partitionBy(*by).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    scanned = hist.withColumn("before_neg", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    agg = scanned.groupBy(*by).agg(
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        F.sum(F.col("pos") * (F.col("before_neg") + 0.5 * F.col("neg"))).alias("_wins"),
    )
    return agg.select(*by, F.try_divide(F.col("_wins"), F.col("P").cast("double") * F.col("N")).alias("auc"))


def macro_over_labels(per_label: DataFrame, by: Sequence[str], value: str, n_labels: int = len(LABELS)) -> DataFrame:
    """Plain mean of ``value`` over labels; null unless all ``n_labels`` are non-null."""
    return per_label.groupBy(*by).agg(
        F.when(F.count(value) == n_labels, F.avg(value)).alias(f"macro_{value}")
    )


def prediction_cells(preds: DataFrame, truth_long: DataFrame) -> DataFrame:
    """Predicted cells with their truth ``y``."""
    return preds.join(truth_long, [ID, "label"])


def cell_accuracy(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    return cells.groupBy(*by).agg(
        F.count(F.lit(1)).alias("cells"),
        F.avg((F.col("pred") == F.col("y")).cast("double")).alias("cell_accuracy"),
    )


def per_row_right(cells: DataFrame, by: Sequence[str], labels: Sequence[str] = LABELS) -> DataFrame:
    """``(*by, id, right, predicted)``: labels predicted right and labels with a prediction."""
    return cells.groupBy(*by, ID).agg(
        F.count_if(F.col("pred") == F.col("y")).alias("right"),
        F.count(F.lit(1)).alias("predicted"),
    )


def row_accuracy(cells: DataFrame, by: Sequence[str], labels: Sequence[str] = LABELS) -> DataFrame:
    """Share of the labels predicted right per row; a missing prediction is wrong."""
    rows = per_row_right(cells, by, labels)
    return rows.select(*by, ID, (F.col("right") / F.lit(float(len(labels)))).alias("row_accuracy"))


def subset_accuracy(cells: DataFrame, by: Sequence[str], labels: Sequence[str] = LABELS) -> DataFrame:
    """Share of rows with every label predicted and right."""
    rows = per_row_right(cells, by, labels)
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("right") == len(labels)).cast("double")).alias("subset_accuracy"),
    )


def weighted_f1(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """F1 per label weighted by its positive cells; 0 when no label has a positive."""
    by = list(by)
    per_label = cells.groupBy(*by, "label").agg(
        F.count_if((F.col("pred") == 1) & (F.col("y") == 1)).alias("tp"),
        F.count_if((F.col("pred") == 1) & (F.col("y") == 0)).alias("fp"),
        F.count_if((F.col("pred") == 0) & (F.col("y") == 1)).alias("fn"),
    )
    denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    f1 = F.coalesce(F.try_divide(2 * F.col("tp").cast("double"), denom), F.lit(0.0))
    support = F.col("tp") + F.col("fn")
    scored = per_label.withColumn("f1", f1).withColumn("support", support)
    agg = scored.groupBy(*by).agg(
        F.sum(F.col("f1") * F.col("support")).alias("_num"), F.sum("support").alias("_den")
    )
    return agg.select(*by, F.coalesce(F.try_divide(F.col("_num"), F.col("_den")), F.lit(0.0)).alias("weighted_f1"))


def log_loss(long: DataFrame, by: Sequence[str]) -> DataFrame:
    """Mean binary cross-entropy with scores clipped to [1e-7, 1 - 1e-7]."""
    p = F.least(F.greatest(F.col("score"), F.lit(EPS)), F.lit(1 - EPS))
    cost = -(F.col("y") * F.log(p) + (1 - F.col("y")) * F.log(1 - p))
    return long.groupBy(*by).agg(F.count(F.lit(1)).alias("cells"), F.avg(cost).alias("log_loss"))


def score_quantiles(long: DataFrame, by: Sequence[str], qs: Sequence[float], accuracy: int = 100000) -> DataFrame:
    """``n`` and approximate quantiles; each value is one of the group's scores."""
    agg = long.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("score", list(qs), accuracy).alias("_q"),
    )
    names = [f"q{round(q * 100)}" for q in qs]
    return agg.select(*by, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])

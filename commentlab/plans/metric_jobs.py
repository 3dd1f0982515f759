"""Held-out metrics of every run from its dev predictions and the true labels."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.functions.text import normalize_word_profile, word_tokens
from commentlab.operators import corpus as corpus_ops
from commentlab.operators import metrics as mx
from commentlab.operators import predictions as pr
from commentlab.plans.common import CLEAN_CORPUS_CTE, IPV4_SQL, TOKEN_SQL, URL_SQL, clean_corpus, label_columns, sql_lower
from commentlab.plans.prediction_jobs import SCORES_CTE, test_scores, usable_scores
from commentlab.schema import ID, LABELS, TEXT
from commentlab.session import fresh_dir
from commentlab.sources.tables import table

CUT = 0.5


def truth(spark: SparkSession, root: str) -> DataFrame:
    """``(id, label, y)`` of the clean labelled corpus."""
    return corpus_ops.select_labels(clean_corpus(spark, root))


def dev_cells(spark: SparkSession, root: str) -> DataFrame:
    """Usable dev score cells joined to the truth: ``(run_id, model, fold, id, label, score, y)``."""
    dev = usable_scores(spark, root).filter(F.col("split") == "dev").drop("split")
    return dev.join(truth(spark, root), [ID, "label"])


def dev_predictions(spark: SparkSession, root: str) -> DataFrame:
    return pr.threshold_scores(dev_cells(spark, root), CUT, False)


# Dev cells with truth, and their 0/1 predictions at 0.5.
DEV_CTE = f"""{CLEAN_CORPUS_CTE}, {SCORES_CTE},
truth AS (UNPIVOT clean_corpus ON {label_columns()} INTO NAME label VALUE y),
dev AS (
    SELECT s.run_id, s.model, s.fold, s.id, s.label, s.score, t.y, CAST(s.score > {CUT} AS INTEGER) AS pred
    FROM scores s JOIN truth t USING (id, label) WHERE s.split = 'dev'
)"""


def _auc_sql(group: str) -> str:
    return f"""
ranked AS (
    SELECT {group}, label, y,
           rank() OVER (PARTITION BY {group}, label ORDER BY score)
           + (count(*) OVER (PARTITION BY {group}, label, score) - 1) / 2.0 AS midrank
    FROM dev
),
auc AS (
    SELECT {group}, label, sum(y) AS positives, sum(1 - y) AS negatives,
           CASE WHEN sum(y) = 0 OR sum(1 - y) = 0 THEN NULL
                ELSE (sum(midrank) FILTER (WHERE y = 1) - sum(y) * (sum(y) + 1) / 2.0) / (sum(y) * sum(1 - y)) END AS auc
    FROM ranked GROUP BY {group}, label
)"""


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC per run and label on the dev comments."""
    return mx.roc_auc(dev_cells(spark, root), ["run_id", "label"])


ROC_AUC_SQL = f"""
WITH {DEV_CTE}, {_auc_sql('run_id')}
SELECT run_id, label, CAST(positives AS BIGINT), CAST(negatives AS BIGINT), auc FROM auc
"""


def label_cut_selection(spark: SparkSession, root: str) -> DataFrame:
    """Per model and label, the score cut with the best F1 on the dev comments of all
    its runs, since the usual 0.5 misses rare labels."""
    return mx.best_f1_cuts(dev_cells(spark, root), ["model", "label"], CUT)


LABEL_CUT_SELECTION_SQL = f"""
WITH {DEV_CTE},
per_score AS (SELECT model, label, score, sum(y) AS pos, count(*) AS n FROM dev GROUP BY model, label, score),
from_score AS (
    SELECT model, label, score, sum(pos) OVER down AS hits, sum(n) OVER down AS predicted,
           sum(pos) OVER (PARTITION BY model, label) AS positives
    FROM per_score WINDOW down AS (PARTITION BY model, label ORDER BY score DESC)
),
best AS (
    SELECT model, label, score AS cut, 2 * hits / (predicted + positives) AS best_f1 FROM from_score WHERE positives > 0
    QUALIFY row_number() OVER (PARTITION BY model, label ORDER BY 2 * hits / (predicted + positives) DESC, score DESC) = 1
),
half AS (
    SELECT model, label, CAST(sum(y) AS BIGINT) AS positives,
           CASE WHEN sum(y) + sum(pred) = 0 THEN 0.0 ELSE 2 * sum(y * pred) / (sum(y) + sum(pred)) END AS half_f1
    FROM dev GROUP BY model, label
)
SELECT model, label, positives, cut, best_f1, half_f1 FROM half LEFT JOIN best USING (model, label)
"""


def length_error_report(spark: SparkSession, root: str) -> DataFrame:
    """How well each model scores comments within the trainers' 300 tokens and longer ones.

    Per model, label and band of length: rows, positives, errors of both kinds at 0.5,
    and AUC, to choose the sequence length for the next training.
    """
    tokens = F.size(word_tokens(normalize_word_profile(TEXT)))
    band = F.when(tokens <= 300, "0-300").when(tokens <= 500, "301-500").otherwise("over 500")
    cells = dev_predictions(spark, root).join(clean_corpus(spark, root).select(ID, band.alias("band")), ID)
    by = ["model", "label", "band"]
    errors = cells.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if((F.col("y") == 1) & (F.col("pred") == 0)).alias("missed"),
        F.count_if((F.col("y") == 0) & (F.col("pred") == 1)).alias("false_alarms"),
    )
    return errors.join(mx.roc_auc(cells, by), by).select(*by, "n_rows", "positives", "missed", "false_alarms", "auc")


LENGTH_ERROR_REPORT_SQL = f"""
WITH {DEV_CTE},
stripped AS (
    SELECT id, regexp_replace(regexp_replace(comment_text, '{URL_SQL}', '', 'g'), '{IPV4_SQL}', '', 'g') AS text FROM clean_corpus
),
lengths AS (SELECT id, len(regexp_extract_all({sql_lower('text')}, '{TOKEN_SQL}')) AS n FROM stripped),
banded AS (
    SELECT model, label, CASE WHEN n <= 300 THEN '0-300' WHEN n <= 500 THEN '301-500' ELSE 'over 500' END AS band, score, y, pred
    FROM dev JOIN lengths USING (id)
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model, label, band ORDER BY score)
              + (count(*) OVER (PARTITION BY model, label, band, score) - 1) / 2.0 AS midrank
    FROM banded
)
SELECT model, label, band, count(*), CAST(sum(y) AS BIGINT), count(*) FILTER (WHERE y = 1 AND pred = 0),
       count(*) FILTER (WHERE y = 0 AND pred = 1),
       CASE WHEN sum(y) > 0 AND sum(1 - y) > 0
            THEN (sum(midrank) FILTER (WHERE y = 1) - sum(y) * (sum(y) + 1) / 2.0) / (sum(y) * sum(1 - y)) END
FROM ranked GROUP BY model, label, band
"""


def label_review_job(spark: SparkSession, root: str) -> DataFrame:
    """How strongly the runs that never trained on a comment contradict each of its labels.

    ``id, label, truth, runs, doubt``; the review list, with the comments' text and the
    most doubtful labels first, is written beside it for people to correct.
    """
    misses = mx.misranked_shares(dev_cells(spark, root), ["run_id", "label"])
    out = fresh_dir(spark, "label_review")
    misses.groupBy(ID, "label").agg(
        F.first("y").cast("int").alias("truth"), F.count_distinct("run_id").alias("runs"), F.avg("miss").alias("doubt")
    ).write.parquet(os.path.join(out, "doubts"))
    doubts = spark.read.parquet(os.path.join(out, "doubts"))
    texts = clean_corpus(spark, root).select(ID, TEXT)
    doubts.join(texts, ID).orderBy(F.desc("doubt"), ID, "label").write.parquet(os.path.join(out, "review"))
    return doubts


LABEL_REVIEW_JOB_SQL = f"""
WITH {DEV_CTE},
sided AS (
    SELECT id, label, run_id, y,
           sum(y) OVER (PARTITION BY run_id, label) AS positives, sum(1 - y) OVER (PARTITION BY run_id, label) AS negatives,
           sum(y) OVER (PARTITION BY run_id, label ORDER BY score) AS pos_to, sum(y) OVER (PARTITION BY run_id, label, score) AS pos_at,
           sum(1 - y) OVER (PARTITION BY run_id, label ORDER BY score) AS neg_to,
           sum(1 - y) OVER (PARTITION BY run_id, label, score) AS neg_at
    FROM dev
)
SELECT id, label, any_value(y), count(*),
       avg(CASE WHEN y = 1 THEN (negatives - neg_to + neg_at / 2.0) / negatives ELSE (pos_to - pos_at / 2.0) / positives END)
FROM sided WHERE positives > 0 AND negatives > 0 GROUP BY id, label
"""


def macro_auc(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold macro AUC per model, pooling the dev rows of all its runs."""
    cells = dev_cells(spark, root)
    per_label = mx.roc_auc(cells, ["model", "label"])
    macro = mx.macro_over_labels(per_label, ["model"], "auc")
    rows = cells.select("model", "run_id", ID).distinct().groupBy("model").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return rows.join(macro, "model").select("model", "n_rows", F.col("macro_auc"))


MACRO_AUC_SQL = f"""
WITH {DEV_CTE}, {_auc_sql('model')},
rows_ AS (SELECT model, count(DISTINCT (run_id, id)) AS n_rows FROM dev GROUP BY model)
SELECT r.model, r.n_rows, CASE WHEN count(a.auc) = 6 THEN avg(a.auc) END AS macro_auc
FROM rows_ r JOIN auc a USING (model) GROUP BY r.model, r.n_rows
"""


def dev_auc_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Held-out macro AUC of every run with dev rows."""
    cells = dev_cells(spark, root)
    macro = mx.macro_over_labels(mx.roc_auc(cells, ["run_id", "label"]), ["run_id"], "auc")
    rows = cells.groupBy("run_id").agg(
        F.first("model").alias("model"), F.first("fold").alias("fold"), F.count_distinct(ID).alias("n_rows")
    )
    return rows.join(macro, "run_id").select("run_id", "model", "fold", "n_rows", "macro_auc")


DEV_AUC_REPORT_JOB_SQL = f"""
WITH {DEV_CTE}, {_auc_sql('run_id')},
rows_ AS (SELECT run_id, any_value(model) AS model, any_value(fold) AS fold, count(DISTINCT id) AS n_rows
          FROM dev GROUP BY run_id)
SELECT r.run_id, r.model, r.fold, r.n_rows, CASE WHEN count(a.auc) = 6 THEN avg(a.auc) END AS macro_auc
FROM rows_ r JOIN auc a USING (run_id) GROUP BY r.run_id, r.model, r.fold, r.n_rows
"""


def subset_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of dev comments with all six labels predicted right, per run."""
    return mx.subset_accuracy(dev_predictions(spark, root), ["run_id"])


SUBSET_ACCURACY_SQL = f"""
WITH {DEV_CTE}, per_id AS (
    SELECT run_id, id, count(*) FILTER (WHERE pred = y) AS right_ FROM dev GROUP BY run_id, id
)
SELECT run_id, count(*) AS rows, avg(CASE WHEN right_ = 6 THEN 1.0 ELSE 0.0 END) AS subset_accuracy
FROM per_id GROUP BY run_id
"""


def cell_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of predicted (comment, label) cells that are right, per run."""
    return mx.cell_accuracy(dev_predictions(spark, root), ["run_id"])


CELL_ACCURACY_SQL = f"""
WITH {DEV_CTE}
SELECT run_id, count(*) AS cells, avg(CASE WHEN pred = y THEN 1.0 ELSE 0.0 END) AS cell_accuracy
FROM dev GROUP BY run_id
"""


def row_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of the six labels right per run and dev comment."""
    return mx.row_accuracy(dev_predictions(spark, root), ["run_id"])


ROW_ACCURACY_SQL = f"""
WITH {DEV_CTE}
SELECT run_id, id, count(*) FILTER (WHERE pred = y) / 6.0 AS row_accuracy FROM dev GROUP BY run_id, id
"""


def weighted_f1(spark: SparkSession, root: str) -> DataFrame:
    """Support-weighted F1 over the labels at the 0.5 cut, per run."""
    return mx.weighted_f1(dev_predictions(spark, root), ["run_id"])


WEIGHTED_F1_SQL = f"""
WITH {DEV_CTE}, pl AS (
    SELECT run_id, label,
           count(*) FILTER (WHERE pred = 1 AND y = 1) AS tp,
           count(*) FILTER (WHERE pred = 1 AND y = 0) AS fp,
           count(*) FILTER (WHERE pred = 0 AND y = 1) AS fn
    FROM dev GROUP BY run_id, label
), f AS (
    SELECT run_id, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
           tp + fn AS support FROM pl
)
SELECT run_id, CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(f1 * support) / sum(support) END AS weighted_f1
FROM f GROUP BY run_id
"""


def log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Mean binary cross-entropy over the dev cells of each run."""
    return mx.log_loss(dev_cells(spark, root), ["run_id"])


LOG_LOSS_SQL = f"""
WITH {DEV_CTE}, c AS (SELECT run_id, y, least(greatest(score, 1e-7), 1 - 1e-7) AS p FROM dev)
SELECT run_id, count(*) AS cells, avg(-(y * ln(p) + (1 - y) * ln(1 - p))) AS log_loss FROM c GROUP BY run_id
"""


def _wrong_labels(pred_cols: dict[str, F.Column], truth_cols: dict[str, F.Column]) -> F.Column:
    flags = [
        F.when(pred_cols[l].isNull() | (pred_cols[l] != truth_cols[l]), F.lit(l)) for l in LABELS
    ]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def misclassified_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the dev comments with a wrong or missing label, naming the labels."""
    preds = pr.threshold_scores(usable_scores(spark, root).filter(F.col("split") == "dev"), CUT)
    wide = preds.groupBy("run_id", ID).agg(
        *[F.max(F.when(F.col("label") == l, F.col("pred"))).alias(f"p_{l}") for l in LABELS]
    )
    joined = wide.join(clean_corpus(spark, root), ID)
    wrong = _wrong_labels({l: F.col(f"p_{l}") for l in LABELS}, {l: F.col(l) for l in LABELS})
    return joined.select("run_id", ID, wrong.alias("wrong_labels")).filter(F.size("wrong_labels") > 0)


MISCLASSIFIED_ROWS_SQL = f"""
WITH {CLEAN_CORPUS_CTE}, {SCORES_CTE},
w AS (
    SELECT run_id, id, {", ".join(f"max(CAST(score > {CUT} AS INTEGER)) FILTER (WHERE label = '{l}') AS p_{l}" for l in LABELS)}
    FROM scores WHERE split = 'dev' GROUP BY run_id, id
),
j AS (
    SELECT w.run_id, w.id, list_filter([{", ".join(f"CASE WHEN w.p_{l} IS NULL OR w.p_{l} <> c.{l} THEN '{l}' END" for l in LABELS)}], lambda x: x IS NOT NULL) AS wrong_labels
    FROM w JOIN clean_corpus c USING (id)
)
SELECT run_id, id, wrong_labels FROM j WHERE len(wrong_labels) > 0
"""


def misclassification_report(spark: SparkSession, root: str) -> DataFrame:
    """Dev comments a run gets wrong on any label at 0.5, with text and share right.

    Repeated score rows count once; a NaN or null score is wrong.
    """
    dev = table(spark, root, "model_scores").filter(F.col("split") == "dev").distinct()
    clean = clean_corpus(spark, root)
    joined = dev.alias("s").join(clean.alias("c"), ID)
    right = sum(
        F.coalesce(((F.col(f"s.{l}") > CUT).cast("int") == F.col(f"c.{l}")) & ~F.isnan(F.col(f"s.{l}")), F.lit(False)).cast("int")
        for l in LABELS
    )
    acc = right / F.lit(float(len(LABELS)))
    return joined.select("s.run_id", ID, F.col(f"c.{TEXT}").alias(TEXT), acc.alias("row_accuracy")).filter(
        F.col("row_accuracy") < 1
    )


MISCLASSIFICATION_REPORT_SQL = f"""
WITH {CLEAN_CORPUS_CTE}, d AS (SELECT DISTINCT * FROM model_scores WHERE split = 'dev'),
j AS (
    SELECT d.run_id, d.id, c.comment_text,
           ({" + ".join(f"CASE WHEN d.{l} IS NOT NULL AND NOT (isnan(d.{l}) OR CAST(d.{l} AS VARCHAR) ILIKE '%nan%') AND CAST(d.{l} > {CUT} AS INTEGER) = c.{l} THEN 1 ELSE 0 END" for l in LABELS)}) / 6.0 AS row_accuracy
    FROM d JOIN clean_corpus c USING (id)
)
SELECT run_id, id, comment_text, row_accuracy FROM j WHERE row_accuracy < 1
"""


def approx_auc_binned(spark: SparkSession, root: str) -> DataFrame:
    """Per run and label, AUC from a histogram of about a thousand score quantiles."""
    return mx.binned_roc_auc(dev_cells(spark, root), ["run_id", "label"])


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each run's test scores per label."""
    return mx.score_quantiles(test_scores(spark, root), ["run_id", "label"], [0.5, 0.9, 0.99])

"""Jobs over the stacked score files of many training runs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.operators import predictions as pr
from commentlab.plans.common import CLEAN_CORPUS_CTE, clean_corpus, label_columns
from commentlab.schema import ID, LABELS
from commentlab.session import fresh_dir
from commentlab.sources import csv_io
from commentlab.sources.tables import table
from commentlab.functions.text import normalize_word_profile


def usable_scores(spark: SparkSession, root: str) -> DataFrame:
    """Long usable cells of ``model_scores``."""
    return pr.ingest_scores(table(spark, root, "model_scores"))


def test_scores(spark: SparkSession, root: str) -> DataFrame:
    return usable_scores(spark, root).filter(F.col("split") == "test")


def test_runs(long_test: DataFrame) -> list[int]:
    """Run ids present in the test split (bounded by the number of runs)."""
    return sorted(r["run_id"] for r in long_test.select("run_id").distinct().collect())


# Usable long score cells: exact repeats collapsed, conflicting rows and bad cells dropped.
SCORES_CTE = f"""
ms_distinct AS (SELECT DISTINCT * FROM model_scores),
ms_verdict AS (SELECT run_id, split, id, count(*) AS n FROM ms_distinct GROUP BY run_id, split, id),
ms_kept AS (
    SELECT d.* FROM ms_distinct d JOIN ms_verdict v USING (run_id, split, id) WHERE v.n = 1
),
ms_long AS (UNPIVOT ms_kept ON {label_columns()} INTO NAME label VALUE score),
scores AS (
    SELECT run_id, model, fold, split, id, label, score FROM ms_long
    WHERE score IS NOT NULL AND NOT (isnan(score) OR CAST(score AS VARCHAR) ILIKE '%nan%')
      AND score >= 0 AND score <= 1
)"""


def prediction_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Store usable long scores, the quarantine, missing test ids and constant runs."""
    raw = table(spark, root, "model_scores")
    out = fresh_dir(spark, "prediction_ingest")
    long = pr.ingest_scores(raw)
    long.write.partitionBy("split").parquet(os.path.join(out, "scores"))
    stored = spark.read.parquet(os.path.join(out, "scores"))
    pr.rejected_scores(raw).write.parquet(os.path.join(out, "quarantine"))
    pr.missing_test_ids(stored, table(spark, root, "test_comments"), raw.select("run_id")).write.parquet(
        os.path.join(out, "missing_test_ids")
    )
    pr.constant_test_scores(stored).write.parquet(os.path.join(out, "constant_scores"))
    return stored.select("run_id", "model", "fold", "split", ID, "label", "score")


PREDICTION_INGEST_SQL = f"""
WITH {SCORES_CTE}
SELECT run_id, model, fold, split, id, label, score FROM scores
"""


def threshold_scores(spark: SparkSession, root: str) -> DataFrame:
    """0/1 predictions at 0.5, exactly 0.5 going to 0."""
    return pr.threshold_scores(usable_scores(spark, root), 0.5, False).select(
        "run_id", "split", ID, "label", "pred"
    )


THRESHOLD_SCORES_SQL = f"""
WITH {SCORES_CTE}
SELECT run_id, split, id, label, CAST(score > 0.5 AS INTEGER) AS pred FROM scores
"""


def align_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Per label, the ids every test run scored, with scores in run order.

    Stores the ids left out per label beside the result.
    """
    long = test_scores(spark, root)
    runs = test_runs(long)
    pr.incomplete_ids(long, runs).write.parquet(
        os.path.join(fresh_dir(spark, "align_predictions"), "left_out")
    )
    return pr.align_predictions(long, runs)


ALIGN_PREDICTIONS_SQL = f"""
WITH {SCORES_CTE}, t AS (SELECT * FROM scores WHERE split = 'test'),
runs AS (SELECT count(DISTINCT run_id) AS r FROM t)
SELECT label, id, list(score ORDER BY run_id) AS scores
FROM t GROUP BY label, id HAVING count(*) = (SELECT r FROM runs)
"""


def wide_scores(spark: SparkSession, root: str) -> DataFrame:
    return pr.long_to_wide(usable_scores(spark, root), ["run_id", "split", ID])


def write_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Write a CSV folder per run and split (header id plus labels); return the rows."""
    wide = wide_scores(spark, root)
    csv_io.write_predictions(wide, os.path.join(fresh_dir(spark, "write_predictions"), "files"))
    return wide.select("run_id", "split", ID, *LABELS)


WRITE_PREDICTIONS_SQL = f"""
WITH {SCORES_CTE}
SELECT run_id, split, id, {", ".join(f"max(score) FILTER (WHERE label = '{l}') AS {l}" for l in LABELS)}
FROM scores GROUP BY run_id, split, id
"""


def write_scored_text(spark: SparkSession, root: str) -> DataFrame:
    """Write each run's dev comments with cleaned text and scores as quoted CSV."""
    dev = wide_scores(spark, root).filter(F.col("split") == "dev").drop("split")
    text = clean_corpus(spark, root).select(ID, normalize_word_profile("comment_text").alias("text"))
    rows = dev.join(text, ID).select("run_id", ID, "text", *LABELS)
    csv_io.write_scored_text(rows, os.path.join(fresh_dir(spark, "write_scored_text"), "files"))
    return rows


WRITE_SCORED_TEXT_SQL = f"""
WITH {CLEAN_CORPUS_CTE}, {SCORES_CTE},
w AS (
    SELECT run_id, id, {", ".join(f"max(score) FILTER (WHERE label = '{l}') AS {l}" for l in LABELS)}
    FROM scores WHERE split = 'dev' GROUP BY run_id, id
)
SELECT w.run_id, w.id,
       regexp_replace(regexp_replace(c.comment_text, '[a-zA-z]+://[^ \\t\\n\\r\\f\\x0B]*', '', 'g'),
                      '\\d{{1,3}}\\.\\d{{1,3}}\\.\\d{{1,3}}\\.\\d{{1,3}}', '', 'g') AS text,
       {", ".join("w." + l for l in LABELS)}
FROM w JOIN clean_corpus c USING (id)
"""

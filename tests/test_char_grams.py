"""Character n-grams counted and weighed inside the tasks that hold the texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from commentlab.plans import feature_jobs
from datasets import data_root

# Made up for the test: repeats, letters beyond 16 bits, a zero character, short and missing texts.
TEXTS = ["abcabcabc", "a😀b😀a😀b", "x\0y\0\0", "a", "", None, "cabcab cab", "ßé漢字 漢字"]


def test_char_weights_need_no_row_per_gram_to_regroup(spark):
    plan = feature_jobs.tfidf_char(spark, data_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Window" not in plan


def test_stacked_rows_hold_the_stacked_features(spark):
    rows, n = feature_jobs.corpus_and_size(spark, data_root("sf0.001"))
    long, width = feature_jobs.stacked(rows, n)
    by_row, same_width = feature_jobs.stacked(rows, n, by_row=True)
    assert by_row.count() == n and width == same_width
    cells = by_row.select("split", "id", F.inline(F.arrays_zip("features", "values")).alias("feature", "value"))
    rounded = [d.withColumn("value", F.round("value", 9)) for d in (long, cells)]
    assert rounded[0].exceptAll(rounded[1]).isEmpty() and rounded[1].exceptAll(rounded[0]).isEmpty()
    assert by_row.filter(F.col("features") != F.array_sort("features")).isEmpty()

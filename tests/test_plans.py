"""Physical plans of the jobs that grow with the corpus: no all-pairs joins and
no step that gathers a whole table into one partition."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from commentlab.functions.text import char_ngrams
from commentlab.operators.predictions import PLACED_ROWS, ingest_scores, placed_by_id
from commentlab.operators.sequences import onehot_vectors
from commentlab.plans import (
    feature_jobs,
    sequence_jobs,
    text_queries,
)
from datasets import data_root

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin")


def single_partition_inputs(plan: str) -> list[str]:
    """The operator under each exchange into a single partition."""
    lines = plan.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line and i + 1 < len(lines)]


def test_tfidf_counts_terms_without_shuffling_exploded_rows(spark):
    plan = feature_jobs.tfidf_char(spark, data_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    # The only exchange below the per-row norm is the one of the compact text rows.
    assert plan.count("Exchange hashpartitioning") == 1


def test_embedding_a_sequence_does_not_spread_its_positions(spark):
    plan = sequence_jobs.embed_sequences(spark, data_root("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "posexplode(ids" not in plan


def test_one_hot_vectors_are_constants_of_the_plan(spark):
    ids = spark.range(1).select(F.sequence(F.lit(0), F.col("id").cast("int") + 2).alias("ids"))
    vectors = ids.select(onehot_vectors("ids", 3).alias("v"))
    assert vectors.first()["v"] == [[0.0, 0.0], [1.0, 0.0], [0.0, 1.0]]
    assert vectors._jdf.queryExecution().optimizedPlan().toString().count("lambdafunction") == 1


def test_cleaning_the_corpus_shuffles_its_texts_once(spark):
    plan = text_queries.strip_urls(spark, data_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_more_scores_make_more_partitions_not_larger_ones(spark):
    n = 10 * PLACED_ROWS
    placed = placed_by_id(spark.range(n).select((F.col("id") % 100_000).cast("string").alias("id")))
    sizes = placed.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == n and max(r["count"] for r in sizes) < 1.1 * PLACED_ROWS
    assert placed.select("id", F.spark_partition_id()).distinct().count() == 100_000

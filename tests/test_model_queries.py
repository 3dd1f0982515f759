"""Model queries on small tables: every label for every comment, whole texts as features."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from commentlab.operators.sequences import pool_embeddings
from commentlab.plans import sequence_jobs


def test_pooling_counts_repeats_and_keeps_rows_without_vectors(spark):
    tokens = spark.createDataFrame(
        [("train", "a", ["x", "y", "x", "gone"]), ("train", "b", ["gone"]), ("test", "c", [])],
        "split string, id string, tokens array<string>",
    )
    vocab = spark.createDataFrame([("x", 1), ("y", 2), ("gone", 3)], "token string, idx long")
    vectors = spark.createDataFrame([("x", [1.0, -2.0]), ("y", [4.0, 1.0])], "token string, vector array<float>")
    rows = {r.id: r for r in pool_embeddings(tokens, vocab, vectors, 10).collect()}
    assert (rows["a"].n_vectors, rows["a"].mean, rows["a"].max) == (3, [2.0, -1.0], [4.0, 1.0])
    assert [(rows[i].n_vectors, rows[i].mean) for i in "bc"] == [(0, None), (0, None)]


def test_pool_embeddings_query_has_a_row_per_comment(spark, sf0001):
    rows = sequence_jobs.pool_embeddings(spark, sf0001)
    assert rows.count() == sequence_jobs.corpus_tokens(spark, sf0001).count()
    assert rows.filter("n_vectors > 0 and size(mean) = 50").count() > 0

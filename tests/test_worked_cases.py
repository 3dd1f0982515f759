"""Small worked cases for the text, feature, metric, split and blend operators."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from commentlab.functions import text as tx
from commentlab.operators import metrics, vocab
from commentlab.operators.predictions import threshold_scores
from commentlab.operators.sequences import encode_sequences


def one(spark, value, fn):
    return spark.createDataFrame([(value,)], "t string").select(fn(F.col("t")).alias("r")).first()["r"]


# ------------------------------------------------------------------ text


def test_strip_urls_takes_brackets_with_the_scheme(spark):
    assert one(spark, "a [http://x.y/z] b", tx.strip_urls) == "a  b"


def test_strip_ipv4_has_no_boundaries(spark):
    assert one(spark, "1234.5.6.7890", tx.strip_ipv4) == "10"


def test_fold_accents(spark):
    assert one(spark, "café ß ﬁ", lambda c: tx.fold_accents(c, "ascii")) == "cafe  fi"
    assert one(spark, "café ß ﬁ", lambda c: tx.fold_accents(c, "unicode")) == "cafe ß fi"
    assert one(spark, None, lambda c: tx.fold_accents(c, "ascii")) is None


def test_word_tokens_keep_apostrophes(spark):
    assert one(spark, "Don't STOP_now, ok?", tx.word_tokens) == ["don't", "stop", "now", "ok"]
    assert one(spark, "", tx.word_tokens) == []


def test_char_tokens_keep_spaces_and_emoji(spark):
    assert one(spark, "a b😀", tx.char_tokens) == ["a", " ", "b", "😀"]
    assert one(spark, "", tx.char_tokens) == []


def test_char_ngrams_run_over_code_points(spark):
    assert one(spark, "a😀bc", lambda c: tx.char_ngrams(c, 2, 2)) == ["a😀", "😀b", "bc"]
    grams = one(spark, "abc", lambda c: tx.char_ngrams(c, 2, 6))
    assert grams == ["ab", "bc", "abc"]


def test_whitespace_runs_collapse_but_single_breaks_stay(spark):
    assert one(spark, "a \t b\nc", tx.collapse_whitespace_runs) == "a b\nc"


def test_pad_sequence_keeps_the_last_ids(spark):
    df = spark.createDataFrame([([1, 2],), ([1, 2, 3, 4, 5],), ([],)], "ids array<int>")
    got = [r["p"] for r in df.select(tx.pad_sequence("ids", 4).alias("p")).collect()]
    assert got == [[0, 0, 1, 2], [2, 3, 4, 5], [0, 0, 0, 0]]


def test_stop_words_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(["to", "be", "or", "not", "or", "to"],)], "t array<string>")
    got = df.select(tx.remove_stop_words("t", ["to", "be"]).alias("r")).first()["r"]
    assert got == ["or", "not", "or"]


def test_word_ngrams_are_words_then_bigrams(spark):
    got = one(spark, "a cat is on the mat", lambda c: tx.word_ngrams(c, ["is", "on"]))
    assert got == ["a", "cat", "the", "mat", "a cat", "cat the", "the mat"]
    assert one(spark, "!!", lambda c: tx.word_ngrams(c)) == []
    assert one(spark, "solo", lambda c: tx.word_ngrams(c)) == ["solo"]


# ------------------------------------------------------------------ vocabulary and sequences


def test_encode_drops_unknown_and_capped_tokens(spark):
    tokens = spark.createDataFrame(
        [("train", "1", ["a", "c", "b", "z"]), ("train", "2", [])], "split string, id string, tokens array<string>"
    )
    vocab_table = spark.createDataFrame([("a", 9, 1), ("b", 5, 2), ("c", 3, 3)], "token string, n long, idx int")
    got = {r["id"]: r["ids"] for r in encode_sequences(tokens, vocab_table, 3).collect()}
    assert got == {"1": [1, 2], "2": []}


def test_vocabulary_index_ranks_by_count_then_token(spark):
    tokens = spark.createDataFrame([("s", "1", ["b", "a", "b", "c", "a", "d"])], "split string, id string, tokens array<string>")
    ranked = vocab.vocabulary_index(vocab.token_counts(tokens))
    got = {r["token"]: r["idx"] for r in ranked.collect()}
    assert got == {"a": 1, "b": 2, "c": 3, "d": 4}


# ------------------------------------------------------------------ TF-IDF


# ------------------------------------------------------------------ metrics


@pytest.fixture()
def scored(spark):
    rows = [
        ("1", "y1", 1, 0.9), ("2", "y1", 0, 0.5), ("3", "y1", 1, 0.5), ("4", "y1", 0, 0.2),
        ("1", "y2", 0, 0.2), ("2", "y2", 0, 0.1), ("3", "y2", 1, 0.8), ("4", "y2", 1, 0.7),
    ]
    return spark.createDataFrame(rows, "id string, label string, y int, score double").withColumn("g", F.lit(1))


def test_auc_counts_ties_half(scored):
    got = {r["label"]: r["auc"] for r in metrics.roc_auc(scored, ["g", "label"]).collect()}
    assert got == {"y1": pytest.approx(0.875), "y2": pytest.approx(1.0)}
    macro = metrics.macro_over_labels(metrics.roc_auc(scored, ["g", "label"]), ["g"], "auc", 2).first()
    assert macro["macro_auc"] == pytest.approx(0.9375)


def test_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([("1", "y", 1, 0.3), ("2", "y", 1, 0.6)], "id string, label string, y int, score double")
    assert metrics.roc_auc(df, ["label"]).first()["auc"] is None


def test_auc_survives_increasing_transforms(spark):
    rng = random.Random(7)
    rows = [(str(i), "y", rng.randint(0, 1), round(rng.random(), 2)) for i in range(200)]
    df = spark.createDataFrame(rows, "id string, label string, y int, score double")
    a = metrics.roc_auc(df, ["label"]).first()["auc"]
    b = metrics.roc_auc(df.withColumn("score", F.col("score") * F.col("score") * 3 + 1), ["label"]).first()["auc"]
    assert a == pytest.approx(b)


def test_log_loss(scored):
    assert metrics.log_loss(scored, ["g"]).first()["log_loss"] == pytest.approx(0.327890, abs=1e-6)


@pytest.mark.parametrize("inclusive, subset, cell, f1", [(False, 0.75, 0.875, 0.833333), (True, 0.75, 0.875, 0.9)])
def test_threshold_metrics(scored, inclusive, subset, cell, f1):
    cells = threshold_scores(scored, 0.5, inclusive)
    assert metrics.subset_accuracy(cells, ["g"], ["y1", "y2"]).first()["subset_accuracy"] == pytest.approx(subset)
    assert metrics.cell_accuracy(cells, ["g"]).first()["cell_accuracy"] == pytest.approx(cell)
    assert metrics.weighted_f1(cells, ["g"]).first()["weighted_f1"] == pytest.approx(f1, abs=1e-6)


# ------------------------------------------------------------------ splits


# ------------------------------------------------------------------ correlation blend


@pytest.mark.parametrize(
    "text, tokens",
    [
        ("Don't stop, I can't!", "do n't stop , i ca n't !"),
        ('He said "hello" (twice).', "he said `` hello '' ( twice ) ."),
        ("They'll gonna win... maybe?", "they 'll gon na win ... maybe ?"),
        ("Cost: $5 & more; ok", "cost : $ 5 & more ; ok"),
        ("  Multiple   spaces\there. ", "multiple spaces here ."),
        ("", ""),
    ],
)
def test_treebank_tokens_pinned(spark, text, tokens):
    assert one(spark, text, tx.treebank_tokens) == tokens

"""A fitted text scoring pipeline: cleaning recipe, TF-IDF vocabulary and one
linear model per label, saved to and restored from one folder.

The vocabulary and idf are stored as a Parquet table beside the MLlib models,
so a restored pipeline weighs new text exactly as the fitted one did and never
refits anything.  Scoring is a per-row job: grams, term counts, a join against
the stored vocabulary, unit-length weights and the models' margins.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence

from pyspark.ml.classification import LinearSVCModel, LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.functions import text as tx
from commentlab.operators import models as md
from commentlab.operators import tfidf
from commentlab.operators.char_grams import gram_totals, gram_weights

KEY = ("split", "id")

_MODEL_CLASSES = {"svm": LinearSVCModel, "logistic": LogisticRegressionModel}


RECIPES = ("svm_word", "lr_word", "lr_char")
# Shortest and longest character n-grams of ``lr_char``.
CHAR_GRAMS = (2, 6)


def recipe_text(rows: DataFrame, recipe: str, key: Sequence[str] = KEY, text_col: str = "text") -> DataFrame:
    """``(*key, text)``: the cleaned text a recipe forms its grams from.

    ``svm_word``: URLs and IPv4 runs deleted, Treebank tokens, lower case.
    ``lr_word`` and ``lr_char``: URLs and IPv4 runs deleted, accents stripped,
    lower case.
    """
    key = list(key)
    if recipe == "svm_word":
        return rows.select(*key, F.lower(tx.normalize_text(F.col(text_col), "linear")).alias("text"))
    if recipe in ("lr_word", "lr_char"):
        return rows.select(
            *key, F.lower(tx.fold_accents(tx.normalize_word_profile(text_col), "unicode")).alias("text")
        )
    raise ValueError(f"unknown recipe {recipe!r}")


def grams_of_text(
    texts: DataFrame, recipe: str, key: Sequence[str] = KEY, stop_words: Sequence[str] = tx.SHORT_STOP_WORDS
) -> DataFrame:
    """``(*key, grams)`` from the output of :func:`recipe_text`.

    ``svm_word``: runs of two or more Unicode word characters and their bigrams.
    ``lr_word``: ASCII words without ``stop_words``, and their bigrams.
    ``lr_char``: 2- to 6-grams of the text with white-space runs squeezed.
    """
    key = list(key)
    if recipe == "lr_char":
        return texts.select(*key, tx.char_ngrams(tx.collapse_whitespace_runs("text"), *CHAR_GRAMS).alias("grams"))
    if recipe == "lr_word":
        words = texts.select(*key, tx.word_list("text", stop_words).alias("_w"))
    elif recipe == "svm_word":
        words = texts.select(*key, tx.word_list("text", (), tx.UNICODE_WORD2_PATTERN).alias("_w"))
    else:
        raise ValueError(f"unknown recipe {recipe!r}")
    return words.select(*key, tx.unigrams_and_bigrams("_w").alias("grams"))


def recipe_grams(rows: DataFrame, recipe: str, key: Sequence[str] = KEY, text_col: str = "text") -> DataFrame:
    """``(*key, grams)``: the n-gram terms a recipe counts for each raw row."""
    return grams_of_text(recipe_text(rows, recipe, key, text_col), recipe, key)


def char_gram_totals(texts: DataFrame) -> DataFrame:
    """``(term, df, total)`` of the ``lr_char`` terms of cleaned texts."""
    return gram_totals(texts.select(tx.collapse_whitespace_runs("text").alias("text")), *CHAR_GRAMS)


def char_gram_weights(texts: DataFrame, vocab: DataFrame, name: str, key: Sequence[str] = KEY) -> DataFrame:
    """``(*key, names, weights)``: each cleaned text's ``lr_char`` terms of ``vocab``, told by the column ``name``."""
    found = gram_weights(tx.collapse_whitespace_runs("text"), vocab, *CHAR_GRAMS, name)
    return texts.select(*key, found.alias("_g")).select(*key, "_g.*")


class LinearTextPipeline:
    """Recipe, vocabulary ``(term, idf, feature)`` and per-label linear models."""

    def __init__(self, recipe: str, kind: str, vocab: DataFrame, width: int, models: dict[str, object]):
        self.recipe = recipe
        self.kind = kind
        self.vocab = vocab.select("term", "idf", F.col("feature").cast("int"))
        self.width = width
        self.models = models

    def features(self, rows: DataFrame, key: Sequence[str] = KEY, cleaned: bool = False) -> DataFrame:
        """``(*key, features)``: a sparse vector for every row of ``rows``.

        ``rows`` holds raw ``text``, or the recipe's cleaned text when ``cleaned``.
        """
        key = list(key)
        texts = rows if cleaned else recipe_text(rows, self.recipe, key)
        if self.recipe == "lr_char":
            found = char_gram_weights(texts, self.vocab, "feature", key)
            return found.select(*key, md.sparse_vector("names", "weights", self.width).alias("features"))
        tf = tfidf.term_frequencies(grams_of_text(texts, self.recipe, key), key=key)
        weights = tfidf.tfidf_weights(tf, self.vocab, key, ["feature"])
        return md.sparse_vectors(weights.select(*key, "feature", F.col("weight").alias("value")), self.width, rows, key)

    def margins(self, rows: DataFrame, key: Sequence[str] = KEY, cleaned: bool = False) -> DataFrame:
        """Long ``(*key, label, margin, probability, pred)`` for every row and label."""
        key = list(key)
        return self.margins_of_features(self.features(rows, key, cleaned), key)

    def margins_of_features(self, feats: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
        """Long ``(*key, label, margin, probability, pred)`` from ``(*key, features)``."""
        return (
            md.margins(self.models, feats, key)
            .withColumn("probability", 1.0 / (1.0 + F.exp(-F.col("margin"))))
            .select(*key, "label", "margin", "probability", "pred")
        )

    def save(self, path: str) -> None:
        """Write vocabulary, models and a small description below ``path``."""
        spark = self.vocab.sparkSession
        self.vocab.write.parquet(os.path.join(path, "vocabulary"))
        md.save_models(spark, self.models, os.path.join(path, "models"))
        meta = {
            "recipe": self.recipe,
            "kind": self.kind,
            "width": self.width,
        }
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.text(os.path.join(path, "meta"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearTextPipeline:
        meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()["value"])
        models = md.load_models(spark, _MODEL_CLASSES[meta["kind"]], os.path.join(path, "models"))
        vocab = spark.read.parquet(os.path.join(path, "vocabulary"))
        return cls(meta["recipe"], meta["kind"], vocab, int(meta["width"]), models)

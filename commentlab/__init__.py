"""Spark-native multi-label comment classification.

Cleans and profiles comment corpora, assigns repeatable folds, builds
vocabularies, TF-IDF and embedding features, corrects spelling and scores
sentiment through joins, trains one classifier per label with MLlib, computes
exact evaluation metrics and blends the predictions of many models.

Every step is a ``DataFrame -> DataFrame`` or ``Column -> Column`` function;
``commentlab.plans`` composes them into jobs that read the raw tables.
"""

from commentlab.schema import LABELS

__all__ = ["LABELS"]

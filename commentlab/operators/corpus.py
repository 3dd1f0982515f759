"""The labelled and unlabelled corpora: validation, repeats, union, long form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlab.functions.text import fill_missing
from commentlab.schema import ID, LABELS, TEXT

_VALID = "_valid"


def _label_ok(label: str) -> F.Column:
    return F.coalesce(F.col(label).isin(0, 1), F.lit(False))


def _valid_row(labels: Sequence[str]) -> F.Column:
    ok = F.lit(True)
    for label in labels:
        ok = ok & _label_ok(label)
    return ok


def _with_validity(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    return df.select(
        F.col(ID),
        fill_missing(TEXT).alias(TEXT),
        *[F.col(l) for l in labels],
        _valid_row(labels).alias(_VALID),
    )


def _id_verdicts(rows: DataFrame) -> DataFrame:
    """Per id: whether a row is invalid, whether rows differ, and one of the rows.

    One partial aggregation by id, so an id with many rows is never gathered in
    one task before they are combined.
    """
    row = F.struct(*[c for c in rows.columns if c not in (ID, _VALID)])
    return rows.groupBy(ID).agg(
        F.bool_or(~F.col(_VALID)).alias("_invalid"), F.min(row).alias("_row"), F.max(row).alias("_last")
    ).select(ID, "_invalid", "_row", (F.col("_row") != F.col("_last")).alias("_differ"))


def clean_labelled_corpus(df: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """One row per accepted id: null text as '', labels 0/1, no conflicting repeats.

    A row is valid when every label is 0 or 1.  Valid rows equal in all
    columns count once.  An id with an invalid row, or with two different
    valid rows, is rejected whole.
    """
    verdicts = _id_verdicts(_with_validity(df, labels))
    accepted = verdicts.filter(~F.col("_invalid") & ~F.col("_differ"))
    return accepted.select(
        F.col(ID),
        F.col(f"_row.{TEXT}").alias(TEXT),
        *[F.col(f"_row.{l}").cast("int").alias(l) for l in labels],
    )


def rejected_labelled_rows(df: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Input rows of rejected ids with a reason: ``bad_label``, ``bad_label_on_id``
    or ``conflicting_id``."""
    rows = _with_validity(df, labels)
    verdicts = _id_verdicts(rows).filter(F.col("_invalid") | F.col("_differ"))
    original = df.withColumn(_VALID, _valid_row(labels))
    flagged = original.join(verdicts.select(ID, "_invalid"), ID)
    reason = (
        F.when(~F.col(_VALID), F.lit("bad_label"))
        .when(F.col("_invalid"), F.lit("bad_label_on_id"))
        .otherwise(F.lit("conflicting_id"))
    )
    return flagged.select(*df.columns, reason.alias("reason"))


def vocabulary_corpus(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """The text vocabularies are fitted on: clean labelled rows as ``train`` and
    every unlabelled row as ``test``; null text is ''."""
    train = clean_labelled_corpus(labelled).select(
        F.lit("train").alias("split"), ID, F.col(TEXT).alias("text")
    )
    test = unlabelled.select(
        F.lit("test").alias("split"), ID, fill_missing(TEXT).alias("text")
    )
    return train.unionByName(test)


def union_corpora(labelled: DataFrame, unlabelled: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Append labelled (``train``) and unlabelled (``test``) rows, keeping every row."""
    train = labelled.select(
        F.lit("train").alias("split"), ID, TEXT, *[F.col(l).cast("int") for l in labels]
    )
    test = unlabelled.select(F.lit("test").alias("split"), ID, TEXT)
    return train.unionByName(test, allowMissingColumns=True)


def fill_missing_text(corpus: DataFrame, value: str = "", text_col: str = TEXT) -> DataFrame:
    """Replace null text with ``value``."""
    return corpus.withColumn(text_col, fill_missing(text_col, value))


def select_labels(corpus: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Long form: one ``(id, label, y)`` row per id and label."""
    return corpus.unpivot(ID, list(labels), "label", "y").select(
        ID, "label", F.col("y").cast("int").alias("y")
    )

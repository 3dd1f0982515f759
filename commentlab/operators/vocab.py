"""Token counts, ranked vocabularies and corpus profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlab.operators.ordering import row_positions


def token_counts(tokens: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """``(token, n)``: occurrences of each token over all rows (map-side combined)."""
    return (
        tokens.select(F.explode(tokens_col).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def vocabulary_index(counts: DataFrame) -> DataFrame:
    """``(token, n, idx)``: ids from 1 by falling count, then token by code point.

    Id 0 is left for padding.  The ranking is distributed (range exchange on
    ``(n desc, token)``), because the tail of rare tokens is most of the table.
    """
    ranked = row_positions(counts, [F.col("n").desc(), F.col("token").asc()], out="_pos")
    return ranked.select("token", "n", (F.col("_pos") + 1).cast("int").alias("idx"))


def vocabulary_cut(vocab: DataFrame, num_words: int, min_count: int = 1) -> DataFrame:
    """Add ``kept``: ids below ``num_words`` with at least ``min_count`` occurrences."""
    return vocab.withColumn(
        "kept", (F.col("idx") < num_words) & (F.col("n") >= min_count)
    )


def corpus_summary(tokens: DataFrame, counts: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """One row: rows per split, total, distinct and repeated tokens, empty rows.

    Row statistics and vocabulary statistics come from one partial
    aggregation over the two inputs side by side, so no join is needed.
    """
    rows = tokens.select(
        F.lit(True).alias("_row"), "split", F.size(tokens_col).alias("_len"), F.lit(None).cast("long").alias("n")
    )
    terms = counts.select(
        F.lit(False).alias("_row"), F.lit(None).cast("string").alias("split"), F.lit(None).cast("int").alias("_len"), "n"
    )
    row = F.col("_row")
    return rows.unionByName(terms).agg(
        F.count_if(row & (F.col("split") == "train")).alias("train_rows"),
        F.count_if(row & (F.col("split") == "test")).alias("test_rows"),
        F.coalesce(F.sum(F.when(row, F.col("_len"))), F.lit(0)).cast("long").alias("total_tokens"),
        F.count_if(~row).alias("distinct_tokens"),
        F.count_if(~row & (F.col("n") > 1)).alias("repeated_tokens"),
        F.count_if(row & (F.col("_len") == 0)).alias("empty_rows"),
    )

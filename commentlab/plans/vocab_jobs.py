"""Vocabulary profiles of the cleaned corpus: counts, ranks, head and tail."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commentlab.functions import text as tx
from commentlab.operators import vocab
from commentlab.plans.common import CORPUS_CTE, corpus_tokens, keyed_corpus
from commentlab.session import fresh_dir

# Word vocabulary cap of the neural trainers: ids below this are kept.
WORD_NUM_WORDS = 156853
# Character vocabulary cap of the character trainers.
CHAR_NUM_WORDS = 68
# Sequences longer than this lose their start when padded.
LONG_LIMIT = 500
# Character rows longer than this are listed by the character report.
LONG_CHAR_LIMIT = 1000


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(token, n)`` over the cleaned corpus."""
    return vocab.token_counts(corpus_tokens(spark, root))


TOKEN_COUNTS_SQL = f"""
WITH {CORPUS_CTE}
SELECT token, n FROM token_counts
"""


def corpus_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows per split, total, distinct and repeated tokens, rows without tokens."""
    tokens = corpus_tokens(spark, root)
    return vocab.corpus_summary(tokens, vocab.token_counts(tokens))


CORPUS_SUMMARY_SQL = f"""
WITH {CORPUS_CTE}
SELECT
    (SELECT count(*) FROM tokens WHERE split = 'train') AS train_rows,
    (SELECT count(*) FROM tokens WHERE split = 'test') AS test_rows,
    (SELECT coalesce(sum(len(tokens)), 0) FROM tokens)::BIGINT AS total_tokens,
    (SELECT count(*) FROM token_counts) AS distinct_tokens,
    (SELECT count(*) FROM token_counts WHERE n > 1) AS repeated_tokens,
    (SELECT count(*) FROM tokens WHERE len(tokens) = 0) AS empty_rows
"""


def word_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """``(token, n, idx)`` of the cleaned corpus."""
    return vocab.vocabulary_index(token_counts(spark, root))


def vocabulary_index(spark: SparkSession, root: str) -> DataFrame:
    """Tokens ranked from 1 by falling count, ties by code point."""
    return word_vocabulary(spark, root)


VOCABULARY_INDEX_SQL = f"""
WITH {CORPUS_CTE}
SELECT token, n, CAST(idx AS INTEGER) AS idx FROM vocab
"""


def vocabulary_cut(spark: SparkSession, root: str) -> DataFrame:
    """``(token, idx, kept)`` under the id cap and a minimum count of 2."""
    cut = vocab.vocabulary_cut(word_vocabulary(spark, root), WORD_NUM_WORDS, 2)
    return cut.select("token", "idx", "kept")


VOCABULARY_CUT_SQL = f"""
WITH {CORPUS_CTE}
SELECT token, CAST(idx AS INTEGER) AS idx, (idx < {WORD_NUM_WORDS} AND n >= 2) AS kept FROM vocab
"""


def word_vocabulary_report(spark: SparkSession, root: str) -> DataFrame:
    """The word vocabulary with its head flag, plus stored side reports.

    Stores the corpus summary, the comments with more than 500 head tokens, and
    the labelled ones among them with their text.
    """
    from commentlab.plans import sequence_jobs

    out = fresh_dir(spark, "word_vocabulary_report")
    vocab_table = word_vocabulary(spark, root)
    report = vocab_table.withColumn("head", F.col("idx") < WORD_NUM_WORDS)
    report.write.parquet(os.path.join(out, "vocabulary"))
    stored = spark.read.parquet(os.path.join(out, "vocabulary"))
    corpus_summary(spark, root).write.json(os.path.join(out, "summary"))
    long_rows = sequence_jobs.long_documents_from(spark, root, stored)
    long_rows.write.parquet(os.path.join(out, "long_documents"))
    sequence_jobs.long_flagged_from(spark, root, long_rows).write.parquet(
        os.path.join(out, "long_flagged_documents")
    )
    return stored.select("token", "n", "idx", "head")


WORD_VOCABULARY_REPORT_SQL = f"""
WITH {CORPUS_CTE}
SELECT token, n, CAST(idx AS INTEGER) AS idx, idx < {WORD_NUM_WORDS} AS head FROM vocab
"""


def approx_distinct_tokens(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimates of distinct tokens per split and for both."""
    tokens = corpus_tokens(spark, root).select("split", F.explode("tokens").alias("token"))
    est = tokens.rollup("split").agg(F.approx_count_distinct("token", 0.005).alias("distinct"))
    return est.select(
        F.coalesce(F.col("split"), F.lit("all")).alias("split"),
        F.col("distinct").cast("double").alias("distinct"),
    )


APPROX_DISTINCT_TOKENS_SQL = f"""
WITH {CORPUS_CTE}, t AS (SELECT split, unnest(tokens) AS token FROM tokens)
SELECT split, CAST(count(DISTINCT token) AS DOUBLE) AS distinct FROM t GROUP BY split
UNION ALL
SELECT 'all', CAST(count(DISTINCT token) AS DOUBLE) FROM t
"""

# Share of a partition's tokens a token must exceed there to stay a candidate.
TOP_TOKENS_SUPPORT = 0.001
TOP_TOKENS = 100


def approx_top_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The ~100 most frequent tokens with counts that undercount by at most 0.1%
    of all tokens.

    Each partition keeps only tokens above 0.1% of its own tokens, so any token
    above 0.1% overall survives somewhere; summing the survivors undercounts a
    token by at most 0.1% of the total.  Only those candidates are shuffled.
    """
    support = TOP_TOKENS_SUPPORT
    tokens = corpus_tokens(spark, root).select("tokens")

    def local_heavy(batches):
        counts: Counter = Counter()
        total = 0
        for pdf in batches:
            for row in pdf["tokens"]:
                counts.update(row)
                total += len(row)
        keep = [(t, n) for t, n in counts.items() if n > support * total]
        yield pd.DataFrame(keep, columns=["token", "n"])

    schema = T.StructType([T.StructField("token", T.StringType()), T.StructField("n", T.LongType())])
    candidates = tokens.mapInPandas(local_heavy, schema)
    summed = candidates.groupBy("token").agg(F.sum("n").cast("double").alias("n"))
    return summed.orderBy(F.col("n").desc(), F.col("token")).limit(TOP_TOKENS)


def char_text(c):
    """The character recipe: word recipe, ASCII fold, Treebank tokens, lower case."""
    return tx.normalize_text(c, "char")


def char_vocabulary_report(spark: SparkSession, root: str) -> DataFrame:
    """Character counts and ranks after the character recipe, with the 68-id head.

    Returns ``(token, n, idx, head, repeated)``; ``repeated`` marks n >= 2.  Stores
    the comments over 1,000 characters with their length.
    """
    out = fresh_dir(spark, "char_vocabulary_report")
    rows = keyed_corpus(spark, root).select("split", "id", char_text("text").alias("text"))
    chars = rows.select("split", "id", tx.char_tokens("text").alias("tokens"))
    table_ = vocab.vocabulary_index(vocab.token_counts(chars)).select(
        "token",
        "n",
        "idx",
        (F.col("idx") < CHAR_NUM_WORDS).alias("head"),
        (F.col("n") >= 2).alias("repeated"),
    )
    long_rows = rows.select("split", "id", F.length("text").alias("n_chars")).filter(
        F.col("n_chars") > LONG_CHAR_LIMIT
    )
    long_rows.write.parquet(os.path.join(out, "long_documents"))
    return table_

"""Inputs shared by many jobs, and the DuckDB SQL that states them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.functions.text import normalize_word_profile, word_tokens
from commentlab.operators.corpus import clean_labelled_corpus, vocabulary_corpus
from commentlab.sources.tables import table


def text_partitions(spark: SparkSession) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def clean_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The clean labelled corpus of ``train_comments``."""
    return clean_labelled_corpus(table(spark, root, "train_comments"))


def corpus(spark: SparkSession, root: str) -> DataFrame:
    """``(split, id, text)``: clean labelled rows and all unlabelled rows."""
    return vocabulary_corpus(table(spark, root, "train_comments"), table(spark, root, "test_comments"))


def keyed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """:func:`corpus`, hash-partitioned on the key so later per-row aggregations need no shuffle."""
    return corpus(spark, root).repartition(text_partitions(spark), "split", "id")


def corpus_tokens(spark: SparkSession, root: str) -> DataFrame:
    """``(split, id, tokens)``: word tokens of the cleaned corpus, hash-partitioned on the key."""
    return keyed_corpus(spark, root).select(
        "split", "id", word_tokens(normalize_word_profile("text")).alias("tokens")
    )


def label_columns(prefix: str = "") -> str:
    from commentlab.schema import LABELS

    return ", ".join(prefix + l for l in LABELS)


_VALID_SQL = " AND ".join(
    f"{l} IN (0, 1)" for l in ("toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate")
)

# The clean labelled corpus: valid rows deduplicated, ids with one valid row and no invalid row.
CLEAN_CORPUS_CTE = f"""
ingest_rows AS (
    SELECT id, coalesce(comment_text, '') AS comment_text, {label_columns()},
           coalesce({_VALID_SQL}, false) AS valid
    FROM train_comments
),
ingest_distinct AS (SELECT DISTINCT * FROM ingest_rows),
ingest_verdicts AS (
    SELECT id, count(*) FILTER (WHERE valid) AS n_valid, count(*) FILTER (WHERE NOT valid) AS n_invalid
    FROM ingest_distinct GROUP BY id
),
clean_corpus AS (
    SELECT d.id, d.comment_text, {label_columns('d.')}
    FROM ingest_distinct d JOIN ingest_verdicts v USING (id)
    WHERE v.n_valid = 1 AND v.n_invalid = 0
)"""

URL_SQL = r"[a-zA-z]+://[^ \t\n\r\f\x0B]*"
IPV4_SQL = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"
TOKEN_SQL = r"[^\t\n\x20-\x26\x28-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]+"



def sql_lower(expr: str) -> str:
    """DuckDB lower-casing with the two Unicode special cases Spark and Python apply:
    dotted capital I becomes i plus a combining dot, and a capital sigma that
    ends a word becomes a final sigma."""
    dotted = f"replace({expr}, 'İ', 'i' || chr(775))"
    final_sigma = f"regexp_replace({dotted}, '(\\pL)Σ($|[^\\pL])', '\\1ς\\2', 'g')"
    return f"lower({final_sigma})"


# The corpus of the vocabulary jobs, its cleaned text and its word tokens.
CORPUS_CTE = CLEAN_CORPUS_CTE + f""",
corpus AS (
    SELECT 'train' AS split, id, comment_text AS text FROM clean_corpus
    UNION ALL
    SELECT 'test' AS split, id, coalesce(comment_text, '') AS text FROM test_comments
),
cleaned AS (
    SELECT split, id, regexp_replace(regexp_replace(text, '{URL_SQL}', '', 'g'), '{IPV4_SQL}', '', 'g') AS text
    FROM corpus
),
tokens AS (
    SELECT split, id, regexp_extract_all({sql_lower('text')}, '{TOKEN_SQL}') AS tokens FROM cleaned
),
token_counts AS (
    SELECT token, count(*) AS n FROM (SELECT unnest(tokens) AS token FROM tokens) GROUP BY token
),
vocab AS (
    SELECT token, n, row_number() OVER (ORDER BY n DESC, token) AS idx FROM token_counts
)"""

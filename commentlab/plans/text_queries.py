"""Per-comment text steps over the vocabulary corpus.

The corpus is the clean labelled corpus as split ``train`` plus every
unlabelled comment as split ``test``, null text as ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.functions import text as tx
from commentlab.operators.text_model import recipe_grams
from commentlab.plans.common import CORPUS_CTE, IPV4_SQL, TOKEN_SQL, URL_SQL, corpus, sql_lower

SHORT_STOP_WORDS = tx.SHORT_STOP_WORDS


def _text_query(spark: SparkSession, root: str, fn) -> DataFrame:
    return corpus(spark, root).select("split", "id", fn(F.col("text")).alias("text"))


def strip_urls(spark: SparkSession, root: str) -> DataFrame:
    """Comment text with web addresses deleted."""
    return _text_query(spark, root, tx.strip_urls)


STRIP_URLS_SQL = f"""
WITH {CORPUS_CTE}
SELECT split, id, regexp_replace(text, '{URL_SQL}', '', 'g') AS text FROM corpus
"""


def strip_ipv4(spark: SparkSession, root: str) -> DataFrame:
    """Comment text with IPv4-like runs deleted."""
    return _text_query(spark, root, tx.strip_ipv4)


STRIP_IPV4_SQL = f"""
WITH {CORPUS_CTE}
SELECT split, id, regexp_replace(text, '{IPV4_SQL}', '', 'g') AS text FROM corpus
"""


def normalize_word_profile(spark: SparkSession, root: str) -> DataFrame:
    """Comment text after the word recipe: web addresses, then IPv4 runs, deleted."""
    return _text_query(spark, root, tx.normalize_word_profile)


NORMALIZE_WORD_PROFILE_SQL = f"""
WITH {CORPUS_CTE}
SELECT split, id, text FROM cleaned
"""


def fold_accents_ascii(spark: SparkSession, root: str) -> DataFrame:
    """Comment text folded to ASCII (NFKD, non-ASCII dropped)."""
    return _text_query(spark, root, lambda c: tx.fold_accents(c, "ascii"))


def fold_accents_unicode(spark: SparkSession, root: str) -> DataFrame:
    """Comment text with combining marks stripped after NFKD."""
    return _text_query(spark, root, lambda c: tx.fold_accents(c, "unicode"))


def treebank_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Treebank tokens of the comment, lower-cased, joined by single spaces."""
    return _text_query(spark, root, tx.treebank_tokens)


def word_tokens(spark: SparkSession, root: str) -> DataFrame:
    """``(split, id, tokens)``: word tokens of the cleaned comment."""
    return corpus(spark, root).select(
        "split", "id", tx.word_tokens(tx.normalize_word_profile("text")).alias("tokens")
    )


WORD_TOKENS_SQL = f"""
WITH {CORPUS_CTE}
SELECT split, id, tokens FROM tokens
"""


def char_tokens(spark: SparkSession, root: str) -> DataFrame:
    """``(split, id, tokens)``: one token per code point of the raw comment."""
    return corpus(spark, root).select("split", "id", tx.char_tokens("text").alias("tokens"))


CHAR_TOKENS_SQL = f"""
WITH {CORPUS_CTE}
SELECT split, id, regexp_extract_all(text, '(?s).') AS tokens FROM corpus
"""


def remove_stop_words(spark: SparkSession, root: str) -> DataFrame:
    """Word tokens without the short stop list."""
    return word_tokens(spark, root).select(
        "split", "id", tx.remove_stop_words("tokens", SHORT_STOP_WORDS).alias("tokens")
    )


_STOP_SQL = ", ".join(f"'{w}'" for w in SHORT_STOP_WORDS)

REMOVE_STOP_WORDS_SQL = f"""
WITH {CORPUS_CTE}
SELECT split, id, list_filter(tokens, lambda t: NOT list_contains([{_STOP_SQL}], t)) AS tokens FROM tokens
"""


def linear_text(c):
    """Text the word and character TF-IDF read: word recipe, accents stripped, lower case."""
    return F.lower(tx.fold_accents(tx.normalize_word_profile(c), "unicode"))


def linear_rows(rows: DataFrame) -> DataFrame:
    """``rows`` with ``text`` replaced by the linear models' text.

    The accent folding runs in Python, so it gets its own projection: array
    lambdas applied afterwards then see a plain column.
    """
    return rows.withColumn("text", linear_text("text"))


def word_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """``(split, id, grams)``: ASCII words without stop words, then their bigrams."""
    return recipe_grams(corpus(spark, root), "lr_word")


def char_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """``(split, id, grams)``: character 2- to 6-grams of the squeezed text."""
    return recipe_grams(corpus(spark, root), "lr_char")


# The word n-grams of the linear models.  ``nfkd_strip_marks`` is NFKD
# followed by dropping combining marks; DuckDB has no built-in for it, so the
# caller registers one before running this SQL.
WORD_NGRAMS_CTE = CORPUS_CTE + f""",
lr_text AS (SELECT split, id, {sql_lower('nfkd_strip_marks(text)')} AS t FROM cleaned),
lr_words AS (
    SELECT split, id,
           list_filter(regexp_extract_all(t, '[A-Za-z0-9_]+'), lambda w: NOT list_contains([{_STOP_SQL}], w)) AS w
    FROM lr_text
),
word_grams AS (
    SELECT split, id, list_concat(w, list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) AS grams
    FROM lr_words
)"""

WORD_NGRAMS_SQL = f"""
WITH {WORD_NGRAMS_CTE}
SELECT split, id, grams FROM word_grams
"""


# White space as Python's str.split() sees it, in RE2 syntax for DuckDB.
_WS_RE2 = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# The character 2- to 6-grams of the linear models, over the same text as the words.
CHAR_NGRAMS_CTE = WORD_NGRAMS_CTE + f""",
char_text AS (SELECT split, id, regexp_replace(t, '{_WS_RE2}{{2,}}', ' ', 'g') AS t FROM lr_text),
char_grams AS (
    SELECT split, id,
           flatten([list_transform(range(1, length(t) - n + 2), lambda i: substring(t, i, n)) FOR n IN range(2, 7)]) AS grams
    FROM char_text
)"""

CHAR_NGRAMS_SQL = f"""
WITH {CHAR_NGRAMS_CTE}
SELECT split, id, grams FROM char_grams
"""

"""TF-IDF features of the linear models, fitted on train and test text together."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.functions import text as tx
from commentlab.functions.text import SHORT_STOP_WORDS
from commentlab.operators import tfidf
from commentlab.plans.common import corpus, text_partitions
from commentlab.plans.text_queries import CHAR_NGRAMS_CTE, WORD_NGRAMS_CTE
from commentlab.operators.text_model import char_gram_totals, char_gram_weights, grams_of_text, recipe_text
from commentlab.session import ensure_checkpoint_dir

WORD_MIN_DF = 2
CHAR_MAX_FEATURES = 50000
SVM_MIN_DF = 3
SVM_MAX_DF = 0.9


@dataclass
class Block:
    """One fitted TF-IDF block: per-row term frequencies and the vocabulary with idf."""

    tf: DataFrame
    vocab: DataFrame

    def weights(self) -> DataFrame:
        return tfidf.tfidf_weights(self.tf, self.vocab)


@dataclass
class CharBlock:
    """A fitted TF-IDF block of character n-grams: the cleaned texts and the vocabulary with idf."""

    texts: DataFrame
    vocab: DataFrame

    def by_feature(self, numbered: DataFrame) -> DataFrame:
        """``(split, id, names, weights)``: each text's features of a numbered vocabulary."""
        return char_gram_weights(self.texts, numbered, "feature")

    def weights(self) -> DataFrame:
        found = char_gram_weights(self.texts, self.vocab, "term")
        return found.select("split", "id", F.inline(F.arrays_zip("names", "weights")).alias("term", "weight"))


def english_stop_words() -> list[str]:
    """Spark's built-in English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def fixed_rows(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and read it back, cutting its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fixed_keyed_rows(df: DataFrame, key=("split", "id")) -> DataFrame:
    """:func:`fixed_rows`, then hash-partitioned on ``key``.

    A checkpoint does not remember how its rows were partitioned.  Shuffling
    the compact per-comment rows once here lets every later per-comment step
    (term counts, norms, regrouping) run without shuffling the much larger
    exploded rows.
    """
    return fixed_rows(df).repartition(text_partitions(df.sparkSession), *key)


def word_block(
    texts: DataFrame,
    n_docs: int,
    min_df: int = WORD_MIN_DF,
    fit_rows: DataFrame | None = None,
    stop_words: Sequence[str] = SHORT_STOP_WORDS,
) -> Block:
    """Word 1-2-gram TF-IDF of the logistic regression over ``lr`` recipe text."""
    tf = tfidf.term_frequencies(grams_of_text(texts, "lr_word", stop_words=stop_words))
    fit_tf = tf if fit_rows is None else tf.join(fit_rows.select("split", "id"), ["split", "id"], "left_semi")
    vocab = fixed_rows(tfidf.term_vocabulary(fit_tf, n_docs, min_df=min_df))
    return Block(tf, vocab)


def char_block(texts: DataFrame, n_docs: int, max_features: int = CHAR_MAX_FEATURES) -> CharBlock:
    """Character 2-6-gram TF-IDF over the most frequent grams of ``lr`` recipe text."""
    return CharBlock(texts, fixed_rows(tfidf.cut_vocabulary(char_gram_totals(texts), n_docs, max_features=max_features)))


def svm_block(texts: DataFrame, fit_rows: DataFrame, n_fit: int) -> Block:
    """SVM word 1-2-grams over ``svm_word`` recipe text, df bounds fitted on ``fit_rows``."""
    tf = tfidf.term_frequencies(grams_of_text(texts, "svm_word"))
    fit_tf = tf.join(fit_rows.select("split", "id"), ["split", "id"], "left_semi")
    vocab = fixed_rows(tfidf.term_vocabulary(fit_tf, n_fit, min_df=SVM_MIN_DF, max_df=SVM_MAX_DF))
    return Block(tf, vocab)


def corpus_and_size(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """The corpus rows, checkpointed, and their number."""
    rows = fixed_keyed_rows(corpus(spark, root))
    return rows, rows.count()


def lr_texts(rows: DataFrame) -> DataFrame:
    """``(split, id, text)`` of the logistic recipes, checkpointed: the accent
    folding runs in Python once, and both TF-IDF blocks reuse its output."""
    return fixed_keyed_rows(recipe_text(rows, "lr_word"))


def term_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Word terms with df >= 2 over train and test rows, with smoothed idf."""
    rows, n = corpus_and_size(spark, root)
    return word_block(lr_texts(rows), n).vocab.select("term", "df", "idf")


def tfidf_word(spark: SparkSession, root: str) -> DataFrame:
    """Unit-length sublinear TF-IDF of each comment's word 1-2-grams."""
    rows, n = corpus_and_size(spark, root)
    return word_block(lr_texts(rows), n).weights()


def tfidf_char(spark: SparkSession, root: str) -> DataFrame:
    """Unit-length sublinear TF-IDF over the 50,000 most frequent character grams."""
    rows, n = corpus_and_size(spark, root)
    return char_block(lr_texts(rows), n).weights()


def stacked(
    rows: DataFrame, n: int, stop_words: Sequence[str] = SHORT_STOP_WORDS, by_row: bool = False
) -> tuple[DataFrame, int]:
    """Character block then word block of the corpus rows, and the total width;
    one row per comment with arrays when ``by_row``."""
    texts = lr_texts(rows)
    char = char_block(texts, n)
    word = word_block(texts, n, stop_words=stop_words)
    return tfidf.stack_features([(char.by_feature, char.vocab), (word.tf, word.vocab)], rows=texts if by_row else None)


def stack_features(spark: SparkSession, root: str) -> DataFrame:
    """Character block then word block in one feature space, numbered by code point order."""
    rows, n = corpus_and_size(spark, root)
    long, _ = stacked(rows, n)
    return long


# Word TF-IDF over the n-grams of ``WORD_NGRAMS_CTE`` (min_df 2, smoothed idf).
TFIDF_WORD_CTE = WORD_NGRAMS_CTE + f""",
docs AS (SELECT count(*) AS n FROM word_grams),
word_tf AS (
    SELECT split, id, term, count(*) AS tf
    FROM (SELECT split, id, unnest(grams) AS term FROM word_grams) GROUP BY split, id, term
),
word_df AS (SELECT term, count(*) AS df FROM word_tf GROUP BY term),
word_vocab AS (
    SELECT term, df, ln((1 + n) / (1.0 + df)) + 1 AS idf FROM word_df, docs
    WHERE df >= {WORD_MIN_DF} AND df <= n
),
word_raw AS (
    SELECT t.split, t.id, t.term, (1 + ln(t.tf)) * v.idf AS raw FROM word_tf t JOIN word_vocab v USING (term)
),
word_weights AS (
    SELECT split, id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY split, id)) AS weight FROM word_raw
)"""

TERM_VOCABULARY_SQL = f"""
WITH {TFIDF_WORD_CTE}
SELECT term, df, idf FROM word_vocab
"""

TFIDF_WORD_SQL = f"""
WITH {TFIDF_WORD_CTE}
SELECT split, id, term, weight FROM word_weights
"""


# Character 2- to 6-gram TF-IDF over the 50,000 most frequent grams.
TFIDF_CHAR_CTE = CHAR_NGRAMS_CTE + f""",
char_docs AS (SELECT count(*) AS n FROM char_grams),
char_tf AS (
    SELECT split, id, term, count(*) AS tf
    FROM (SELECT split, id, unnest(grams) AS term FROM char_grams) GROUP BY split, id, term
),
char_stats AS (SELECT term, count(*) AS df, sum(tf) AS total FROM char_tf GROUP BY term),
char_vocab AS (
    SELECT term, df, ln((1 + n) / (1.0 + df)) + 1 AS idf
    FROM (SELECT * FROM char_stats ORDER BY total DESC, term LIMIT {CHAR_MAX_FEATURES}), char_docs
),
char_raw AS (
    SELECT t.split, t.id, t.term, (1 + ln(t.tf)) * v.idf AS raw FROM char_tf t JOIN char_vocab v USING (term)
),
char_weights AS (
    SELECT split, id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY split, id)) AS weight FROM char_raw
)"""

TFIDF_CHAR_SQL = f"""
WITH {TFIDF_CHAR_CTE}
SELECT split, id, term, weight FROM char_weights
"""

STACK_FEATURES_SQL = f"""
WITH {TFIDF_CHAR_CTE}, {TFIDF_WORD_CTE[len(WORD_NGRAMS_CTE) + 1:]},
char_index AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS feature FROM char_vocab),
word_index AS (
    SELECT term, CAST((SELECT count(*) FROM char_vocab) + row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS feature
    FROM word_vocab
)
SELECT w.split, w.id, i.feature, w.weight AS value FROM char_weights w JOIN char_index i USING (term)
UNION ALL
SELECT w.split, w.id, i.feature, w.weight AS value FROM word_weights w JOIN word_index i USING (term)
"""

"""Spelling correction and sentiment of the corpus, from a dictionary and a lexicon."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentlab.functions import text as tx
from commentlab.operators import enrich
from commentlab.plans.common import CORPUS_CTE, clean_corpus, corpus_tokens, keyed_corpus
from commentlab.plans.feature_jobs import fixed_keyed_rows, fixed_rows
from commentlab.schema import ID, LABELS, TEXT
from commentlab.session import fresh_dir
from commentlab.sources.tables import table


def spell_correct(spark: SparkSession, root: str) -> DataFrame:
    """``(token, correction, edits)`` for every distinct word token of the corpus."""
    words = corpus_tokens(spark, root).select(F.explode("tokens").alias("token"))
    return enrich.spell_correct(words, table(spark, root, "spelling_counts"))


def sentiment_polarity(spark: SparkSession, root: str) -> DataFrame:
    """``(split, id, polarity, hits)`` of each comment's word tokens."""
    return enrich.sentiment_polarity(corpus_tokens(spark, root), table(spark, root, "polarity_lexicon"))


SENTIMENT_POLARITY_SQL = f"""
WITH {CORPUS_CTE},
entries AS (
    SELECT word,
           avg(polarity) FILTER (WHERE kind = 'word') AS polarity,
           avg(intensity) FILTER (WHERE kind = 'intensifier') AS intensity,
           bool_or(kind = 'negation') AS negation
    FROM polarity_lexicon GROUP BY word
),
positions AS (
    SELECT split, id, unnest(generate_series(1, len(tokens))) AS pos, unnest(tokens) AS token FROM tokens
),
flagged AS (
    SELECT p.split, p.id, p.pos, e.polarity,
           lag(e.intensity, 1) OVER w AS prev_int,
           lag(coalesce(e.negation, false), 1) OVER w AS prev_neg,
           lag(coalesce(e.negation, false), 2) OVER w AS prev2_neg
    FROM positions p LEFT JOIN entries e ON p.token = e.word
    WINDOW w AS (PARTITION BY p.split, p.id ORDER BY p.pos)
),
vals AS (
    SELECT split, id,
           CASE WHEN coalesce(prev_neg, false) OR (prev_int IS NOT NULL AND coalesce(prev2_neg, false))
                THEN -0.5 * greatest(-1.0, least(1.0, polarity * coalesce(prev_int, 1.0)))
                ELSE greatest(-1.0, least(1.0, polarity * coalesce(prev_int, 1.0))) END AS v
    FROM flagged WHERE polarity IS NOT NULL
),
per_row AS (SELECT split, id, avg(v) AS p, count(*) AS h FROM vals GROUP BY split, id)
SELECT t.split, t.id, coalesce(r.p, 0.0) AS polarity, CAST(coalesce(r.h, 0) AS INTEGER) AS hits
FROM tokens t LEFT JOIN per_row r USING (split, id)
"""


def correct_texts(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(split, id, comment_text)``: each ``text`` as lower-case Treebank tokens, its words corrected."""
    text = F.lower(tx.normalize_text("text", "spell"))
    tokens = fixed_keyed_rows(rows.select("split", ID, F.split(text, " ").alias("tokens")))
    words = tokens.select(F.explode("tokens").alias("token")).filter(F.col("token").rlike(f"^{tx.WORD_TOKEN_PATTERN}$"))
    corrections = fixed_rows(enrich.spell_correct(words, dictionary))
    return enrich.apply_corrections(tokens, corrections).select("split", ID, F.array_join("tokens", " ").alias(TEXT))


def spell_correct_report(spark: SparkSession, root: str) -> DataFrame:
    """What correcting the corpus would change: per split and edit distance, the number
    and share of distinct words and of their occurrences.  A null distance stands for
    words without a candidate."""
    words = corpus_tokens(spark, root).select("split", F.explode("tokens").alias("token"))
    counts = fixed_rows(words.groupBy("split", "token").agg(F.count(F.lit(1)).alias("n")))
    edits = enrich.spell_correct(counts, table(spark, root, "spelling_counts")).select("token", "edits")
    report = (
        counts.join(edits, "token")
        .groupBy("split", "edits")
        .agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("occurrences"))
    )
    whole = Window.partitionBy("split")
    return report.select(
        "*",
        (F.col("words") / F.sum("words").over(whole)).alias("word_share"),
        (F.col("occurrences") / F.sum("occurrences").over(whole)).alias("occurrence_share"),
    )


def spelling_sentiment_enrichment_job(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite every split with spelling-corrected text and a sentiment column.

    Text follows the spelling recipe (ASCII folding, Treebank tokens, lower
    case); each distinct word is corrected once against ``spelling_counts``,
    while punctuation and other tokens stay in place.  The words of the
    corrected text are scored against ``polarity_lexicon``.  The result, with
    the labels of labelled rows, is written per split.
    """
    fixed = fixed_keyed_rows(correct_texts(keyed_corpus(spark, root), table(spark, root, "spelling_counts")))
    polarity = enrich.sentiment_polarity(
        fixed.select("split", ID, tx.word_tokens(TEXT).alias("tokens")), table(spark, root, "polarity_lexicon")
    )
    labels = clean_corpus(spark, root).select(ID, *LABELS)
    out = (
        fixed.join(polarity, ["split", ID])
        .join(labels, ID, "left")
        .select(
            "split",
            ID,
            TEXT,
            F.col("polarity").alias("tb_sentiment"),
            *LABELS,
        )
    )
    path = os.path.join(fresh_dir(spark, "spelling_sentiment_enrichment_job"), "corpus")
    out.write.partitionBy("split").parquet(path)
    return spark.read.parquet(path).select("split", ID, TEXT, "tb_sentiment", *LABELS)

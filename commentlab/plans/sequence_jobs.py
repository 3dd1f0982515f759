"""Sequence features of the word and character trainers, and word vectors."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.functions import text as tx
from commentlab.operators import sequences as seq
from commentlab.operators import vocab
from commentlab.plans.common import CORPUS_CTE, clean_corpus, corpus_tokens, keyed_corpus
from commentlab.plans.vocab_jobs import (
    CHAR_NUM_WORDS,
    LONG_LIMIT,
    WORD_NUM_WORDS,
    char_text,
    word_vocabulary,
)
from commentlab.schema import ID, LABELS, TEXT
from commentlab.session import fresh_dir
from commentlab.sources.tables import table
from commentlab.sources.vectors import parse_vector_lines, read_word_vectors

WORD_SEQUENCE_LENGTH = 300
CHAR_SEQUENCE_LENGTH = 2000
VECTOR_DIM = 50
EMBEDDING_SEED = 2018


def encoded_words(spark: SparkSession, root: str, vocab_table: DataFrame | None = None) -> DataFrame:
    """``(split, id, ids)``: unpadded word ids below the cap."""
    tokens = corpus_tokens(spark, root)
    vocab_table = vocab_table if vocab_table is not None else word_vocabulary(spark, root)
    return seq.encode_sequences(tokens, vocab_table, WORD_NUM_WORDS)


def encode_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Word ids of every corpus row, in order, unknown and over-cap tokens dropped."""
    return encoded_words(spark, root)


ENCODE_SEQUENCES_SQL = f"""
WITH {CORPUS_CTE}, pos AS (
    SELECT split, id, generate_subscripts(tokens, 1) AS p, unnest(tokens) AS token FROM tokens
)
SELECT t.split, t.id,
       coalesce((SELECT list(CAST(v.idx AS INTEGER) ORDER BY p.p) FROM pos p JOIN vocab v USING (token)
                 WHERE p.split = t.split AND p.id = t.id AND v.idx < {WORD_NUM_WORDS}), []) AS ids
FROM tokens t
"""


def pad_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Word ids cut or left-padded to 300."""
    return seq.pad_sequences(encoded_words(spark, root), WORD_SEQUENCE_LENGTH)


def long_documents_from(spark: SparkSession, root: str, vocab_table: DataFrame) -> DataFrame:
    encoded = encoded_words(spark, root, vocab_table)
    return seq.long_documents(encoded, LONG_LIMIT).select("split", "id", "n_ids")


def long_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rows with more than 500 ids under the cap, so padding would cut their start."""
    return long_documents_from(spark, root, word_vocabulary(spark, root))


LONG_DOCUMENTS_SQL = f"""
WITH {CORPUS_CTE}, n AS (
    SELECT split, id, count(*) AS n_ids
    FROM (SELECT split, id, unnest(tokens) AS token FROM tokens) JOIN vocab USING (token)
    WHERE idx < {WORD_NUM_WORDS}
    GROUP BY split, id
)
SELECT split, id, CAST(n_ids AS INTEGER) AS n_ids FROM n WHERE n_ids > {LONG_LIMIT}
"""


def long_flagged_from(spark: SparkSession, root: str, long_rows: DataFrame) -> DataFrame:
    flagged = long_rows.filter(F.col("split") == "train").join(clean_corpus(spark, root), ID)
    any_label = F.greatest(*[F.col(l) for l in LABELS]) == 1
    return flagged.filter(any_label).select(ID, "n_ids", TEXT, *LABELS)


def long_flagged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Long labelled comments with any label set, with their text."""
    return long_flagged_from(spark, root, long_documents(spark, root))


LONG_FLAGGED_DOCUMENTS_SQL = f"""
WITH {CORPUS_CTE}, n AS (
    SELECT split, id, count(*) AS n_ids
    FROM (SELECT split, id, unnest(tokens) AS token FROM tokens) JOIN vocab USING (token)
    WHERE idx < {WORD_NUM_WORDS}
    GROUP BY split, id
)
SELECT c.id, CAST(n.n_ids AS INTEGER) AS n_ids, c.comment_text, {", ".join("c." + l for l in LABELS)}
FROM n JOIN clean_corpus c ON n.id = c.id
WHERE n.split = 'train' AND n.n_ids > {LONG_LIMIT} AND greatest({", ".join("c." + l for l in LABELS)}) = 1
"""


def word_sequence_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Store padded word sequences per split with their vocabulary; return them."""
    out = fresh_dir(spark, "word_sequence_features_job")
    vocab_path = os.path.join(out, "vocabulary")
    word_vocabulary(spark, root).write.parquet(vocab_path)
    stored_vocab = spark.read.parquet(vocab_path)
    padded = seq.pad_sequences(encoded_words(spark, root, stored_vocab), WORD_SEQUENCE_LENGTH)
    seq_path = os.path.join(out, "sequences")
    padded.write.partitionBy("split").parquet(seq_path)
    return spark.read.parquet(seq_path).select("split", "id", "ids")


def char_vocabulary(spark: SparkSession, root: str, text_fn=char_text) -> tuple[DataFrame, DataFrame]:
    rows = keyed_corpus(spark, root).select("split", "id", tx.char_tokens(text_fn("text")).alias("tokens"))
    return rows, vocab.vocabulary_index(vocab.token_counts(rows))


def char_sequence_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Store padded character-id sequences (68-id cap, 2,000 long); return them."""
    out = fresh_dir(spark, "char_sequence_features_job")
    rows, char_vocab = char_vocabulary(spark, root)
    char_vocab.write.parquet(os.path.join(out, "vocabulary"))
    stored_vocab = spark.read.parquet(os.path.join(out, "vocabulary"))
    encoded = seq.encode_sequences(rows, stored_vocab, CHAR_NUM_WORDS)
    padded = seq.pad_sequences(encoded, CHAR_SEQUENCE_LENGTH)
    padded.write.partitionBy("split").parquet(os.path.join(out, "sequences"))
    return spark.read.parquet(os.path.join(out, "sequences")).select("split", "id", "ids")


def onehot_text(c):
    """Character recipe without Treebank: word recipe, ASCII fold, lower case."""
    return F.lower(tx.fold_accents(tx.normalize_word_profile(c), "ascii"))


def onehot_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Padded character ids (68 cap, 2,000 long), each as a 67-float one-hot vector."""
    rows, char_vocab = char_vocabulary(spark, root, onehot_text)
    encoded = seq.encode_sequences(rows, char_vocab, CHAR_NUM_WORDS)
    padded = seq.pad_sequences(encoded, CHAR_SEQUENCE_LENGTH)
    return padded.select("split", "id", seq.onehot_vectors("ids", CHAR_NUM_WORDS).alias("vectors"))


def word_vectors(spark: SparkSession, root: str) -> DataFrame:
    """``(token, vector)`` parsed from ``vector_lines``."""
    return read_word_vectors(table(spark, root, "vector_lines"), VECTOR_DIM)


def word_vector_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Parse the vector file, store rejected lines, return one vector per token."""
    lines = table(spark, root, "vector_lines")
    out = fresh_dir(spark, "word_vector_ingest")
    parsed = parse_vector_lines(lines, VECTOR_DIM)
    parsed.filter(F.col("reason").isNotNull()).select("line_no", "line", "reason").write.parquet(os.path.join(out, "quarantine"))
    return read_word_vectors(lines, VECTOR_DIM)


WORD_VECTOR_INGEST_SQL = r"""
WITH body AS (
    SELECT line_no, string_split(regexp_replace(line, '\s+$', ''), ' ') AS parts
    FROM vector_lines WHERE line_no > 1
),
good AS (
    SELECT line_no, parts[1] AS token, parts[2:] AS vals FROM body
    WHERE len(parts) = 51
      AND len(list_filter(parts[2:], lambda v: NOT regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0
)
SELECT token, list_transform(arg_max(vals, line_no), lambda v: CAST(v AS FLOAT)) AS vector
FROM good GROUP BY token
"""


def vector_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per split, how many distinct words and word occurrences have a vector.

    Stores the words without one, with their counts, most frequent first.
    """
    words = corpus_tokens(spark, root).select("split", F.explode("tokens").alias("token"))
    counts = words.groupBy("split", "token").agg(F.count(F.lit(1)).alias("n"))
    known = word_vectors(spark, root).select("token", F.lit(True).alias("known"))
    path = fresh_dir(spark, "vector_coverage_report")
    counts.join(known, "token", "left").select("split", "token", "n", F.col("known").isNotNull().alias("covered")).write.parquet(
        os.path.join(path, "words")
    )
    stored = spark.read.parquet(os.path.join(path, "words"))
    stored.filter("not covered").select("split", "token", "n").orderBy(F.desc("n"), "token", "split").write.parquet(
        os.path.join(path, "uncovered")
    )
    totals = stored.groupBy("split").agg(
        F.count(F.lit(1)).alias("words"),
        F.count_if("covered").alias("covered_words"),
        F.sum("n").alias("occurrences"),
        F.sum(F.when(F.col("covered"), F.col("n")).otherwise(0)).alias("covered_occurrences"),
    )
    return totals.withColumns(
        {
            "word_share": F.col("covered_words") / F.col("words"),
            "occurrence_share": F.col("covered_occurrences") / F.col("occurrences"),
        }
    )


VECTOR_COVERAGE_REPORT_SQL = f"""
WITH {CORPUS_CTE},
vectors AS (SELECT token FROM ({WORD_VECTOR_INGEST_SQL})),
counts AS (
    SELECT split, token, count(*) AS n, token IN (SELECT token FROM vectors) AS covered
    FROM (SELECT split, unnest(tokens) AS token FROM tokens) GROUP BY split, token
)
SELECT split, count(*) AS words, count(*) FILTER (WHERE covered) AS covered_words,
       CAST(sum(n) AS BIGINT) AS occurrences, CAST(coalesce(sum(n) FILTER (WHERE covered), 0) AS BIGINT) AS covered_occurrences,
       count(*) FILTER (WHERE covered) / count(*) AS word_share,
       coalesce(sum(n) FILTER (WHERE covered), 0) / sum(n) AS occurrence_share
FROM counts GROUP BY split
"""


def embedding_table(spark: SparkSession, root: str) -> DataFrame:
    vocab_table = word_vocabulary(spark, root)
    return seq.embedding_table(
        vocab_table, word_vectors(spark, root), WORD_NUM_WORDS, VECTOR_DIM, EMBEDDING_SEED
    )


def embedding_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Store and return the embedding table of the capped word vocabulary."""
    path = os.path.join(fresh_dir(spark, "embedding_matrix_job"), "table")
    embedding_table(spark, root).write.parquet(path)
    return spark.read.parquet(path).select("idx", "token", "pretrained", "vector")


def embed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every position of each padded word sequence with its embedding vector."""
    vocab_table = word_vocabulary(spark, root)
    table_ = seq.embedding_table(
        vocab_table, word_vectors(spark, root), WORD_NUM_WORDS, VECTOR_DIM, EMBEDDING_SEED
    )
    padded = seq.pad_sequences(encoded_words(spark, root, vocab_table), WORD_SEQUENCE_LENGTH)
    return seq.embed_sequences(padded, table_, WORD_NUM_WORDS + 1)


def pool_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Mean and max of the pretrained vectors of each row's capped tokens."""
    return seq.pool_embeddings(
        corpus_tokens(spark, root), word_vocabulary(spark, root), word_vectors(spark, root), WORD_NUM_WORDS
    )

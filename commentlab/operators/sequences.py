"""Token-id sequences, embedding tables and pooled document vectors.

Lookups are equi-joins against the vocabulary head, which is bounded by the id
cap, so broadcasting it is safe; a head small enough to sit in a plan literal
(characters) becomes a map expression and needs no join at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commentlab.functions.hashing import seeded_uniform
from commentlab.functions.text import pad_sequence

# A vocabulary head up to this many entries is inlined as a map literal.
MAP_LOOKUP_LIMIT = 4096
# A vocabulary head up to this many entries may be broadcast to every task.
BROADCAST_ROWS_LIMIT = 4_000_000
# Sequences given their vectors at a time: 300 vectors of 50 floats take 60 kB.
EMBEDDED_ROWS = 128


def bounded_broadcast(df: DataFrame, bound: int | None) -> DataFrame:
    """Broadcast ``df`` only when its row count is capped by a parameter."""
    if bound is not None and bound <= BROADCAST_ROWS_LIMIT:
        return F.broadcast(df)
    return df


def encode_sequences(
    tokens: DataFrame,
    vocab: DataFrame,
    num_words: int | None,
    key: Sequence[str] = ("split", "id"),
    tokens_col: str = "tokens",
    out: str = "ids",
) -> DataFrame:
    """Replace tokens by their ``idx`` below ``num_words``; others are dropped.

    Order and repeats are kept, and a row without a kept token gets an empty
    list.  ``tokens`` should be partitioned on ``key`` so the regrouping after
    the lookup needs no shuffle.
    """
    head = vocab.select("token", "idx")
    if num_words is not None:
        head = head.filter(F.col("idx") < num_words)
    key = list(key)
    if num_words is not None and num_words <= MAP_LOOKUP_LIMIT:
        # A map is searched from its start, so the most frequent tokens go first.
        pairs = head.orderBy("idx").collect()
        if not pairs:
            return tokens.select(*key, F.array().cast("array<int>").alias(out))
        mapping = F.create_map(*[x for r in pairs for x in (F.lit(r["token"]), F.lit(int(r["idx"])))])
        looked = F.transform(F.col(tokens_col), lambda t: F.element_at(mapping, t))
        return tokens.select(*key, F.filter(looked, lambda i: i.isNotNull()).alias(out))
    exploded = tokens.select(*key, F.posexplode_outer(tokens_col).alias("_pos", "token"))
    joined = exploded.join(bounded_broadcast(head, num_words), "token", "left")
    grouped = joined.groupBy(*key).agg(
        F.sort_array(
            F.collect_list(F.when(F.col("idx").isNotNull(), F.struct("_pos", "idx")))
        ).alias("_pairs")
    )
    return grouped.select(*key, F.transform("_pairs", lambda p: p["idx"]).alias(out))


def pad_sequences(df: DataFrame, length: int, col: str = "ids") -> DataFrame:
    """Keep the last ``length`` ids of ``col`` and left-pad with 0."""
    return df.withColumn(col, pad_sequence(col, length))


def long_documents(encoded: DataFrame, limit: int, col: str = "ids") -> DataFrame:
    """Rows whose unpadded sequence has more than ``limit`` ids, with ``n_ids``."""
    return encoded.withColumn("n_ids", F.size(col).cast("int")).filter(F.col("n_ids") > limit)


def hashed_vector(key: Column, dim: int, seed: int) -> Column:
    """``dim`` repeatable values in [-1, 1) derived from ``key`` and ``seed``."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(dim - 1)),
        lambda d: seeded_uniform(F.concat(key, F.lit(":"), d.cast("string")), seed).cast("float"),
    )


def embedding_table(
    vocab: DataFrame, vectors: DataFrame, num_words: int, dim: int, seed: int = 2018
) -> DataFrame:
    """``(idx, token, pretrained, vector)`` for ids 0..min(num_words, V).

    A token's pretrained vector where it has one, a vector hashed from the
    token and seed elsewhere, and zeros for the padding id 0.  The vector
    file is joined against the capped vocabulary, never broadcast itself.
    """
    words = vocab.filter(F.col("idx") <= num_words).select("idx", "token")
    matched = vectors.join(bounded_broadcast(words, num_words + 1), "token").select(
        "token", F.col("vector").alias("_pre")
    )
    table = words.join(bounded_broadcast(matched, num_words + 1), "token", "left").select(
        F.col("idx").cast("int").alias("idx"),
        "token",
        F.col("_pre").isNotNull().alias("pretrained"),
        F.coalesce(F.col("_pre"), hashed_vector(F.col("token"), dim, seed)).alias("vector"),
    )
    padding = vocab.sparkSession.createDataFrame(
        [(0, None, False, [0.0] * dim)], "idx int, token string, pretrained boolean, vector array<float>"
    )
    return padding.unionByName(table)


def embed_sequences(
    padded: DataFrame, table: DataFrame, num_rows: int, key: Sequence[str] = ("split", "id")
) -> DataFrame:
    """``vectors``: the table row of the id at every position of ``ids``.

    A table of few enough rows is sent to every executor once and looked up a
    batch at a time, so positions are neither spread over rows nor regrouped.
    """
    key = list(key)
    rows = table.select("idx", "vector")
    if num_rows <= BROADCAST_ROWS_LIMIT:
        found = rows.toArrow().combine_chunks()
        shared = padded.sparkSession.sparkContext.broadcast(found)
        schema = padded.select(*key).schema.add("vectors", T.ArrayType(rows.schema["vector"].dataType))
        return padded.select(*key, "ids").mapInArrow(_vector_lookup(shared), schema)
    exploded = padded.select(*key, F.posexplode("ids").alias("_pos", "idx"))
    grouped = exploded.join(rows, "idx", "left").groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct("_pos", "vector"))).alias("_pairs")
    )
    return grouped.select(*key, F.transform("_pairs", lambda p: p["vector"]).alias("vectors"))


def _vector_lookup(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace the ``ids`` of each batch by the vectors of a broadcast ``(idx, vector)`` table."""

    def look_up(batches):
        idx, vectors = (column.combine_chunks() for column in shared.value.columns)
        for whole in batches:
            for start in range(0, len(whole), EMBEDDED_ROWS):
                batch = whole.slice(start, EMBEDDED_ROWS)
                ids = batch.column("ids")
                places = pc.index_in(ids.flatten(), value_set=idx)
                ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))
                offsets = pa.array(np.concatenate([[0], ends]).astype("int32"))
                found = pa.ListArray.from_arrays(offsets, vectors.take(places))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*batch.schema.names[:-1], "vectors"])

    return look_up


def pool_embeddings(
    tokens: DataFrame,
    vocab: DataFrame,
    vectors: DataFrame,
    num_words: int,
    key: Sequence[str] = ("split", "id"),
    tokens_col: str = "tokens",
) -> DataFrame:
    """Per row, the mean and max of each dimension over its tokens' vectors.

    Tokens count when their id is below ``num_words`` and they have a vector;
    repeats count each time.  Rows with none get ``n_vectors`` 0 and null
    ``mean`` and ``max``.
    """
    key = list(key)
    head = vocab.filter(F.col("idx") < num_words).select("token")
    head_vectors = vectors.join(bounded_broadcast(head, num_words), "token").select(
        "token", array_to_vector(F.col("vector")).alias("_v")
    )
    exploded = tokens.select(*key, F.explode(tokens_col).alias("token"))
    joined = exploded.join(bounded_broadcast(head_vectors, num_words), "token")
    stats = Summarizer.metrics("mean", "max")
    pooled = joined.groupBy(*key).agg(
        F.count("_v").cast("int").alias("n_vectors"),
        stats.summary(F.col("_v")).alias("_s"),
    ).select(
        *key,
        "n_vectors",
        vector_to_array("_s.mean", "float32").alias("mean"),
        vector_to_array("_s.max", "float32").alias("max"),
    )
    return tokens.select(*key).join(pooled, key, "left").fillna(0, "n_vectors")


def onehot_vectors(ids: str | Column, size: int) -> Column:
    """Each id as ``size - 1`` floats: 0 is all zeros, i has a 1 at position i."""
    c = F.col(ids) if isinstance(ids, str) else ids
    zeros = lambda n: F.array_repeat(F.lit(0.0).cast("float"), n)
    one = F.array(F.lit(1.0).cast("float"))
    # Constants, so Spark works the vectors out once and each position only picks one.
    vectors = F.array(zeros(size - 1), *[F.concat(zeros(i - 1), one, zeros(size - 1 - i)) for i in range(1, size)])
    return F.transform(c, lambda i: F.coalesce(F.get(vectors, i), zeros(size - 1)))

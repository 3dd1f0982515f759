"""Remove passages that occur more than once anywhere in a corpus.

A passage is a window of ``window`` consecutive words.  Every word covered by a
window whose word sequence also starts elsewhere is removed; windows are judged
on the input, so all occurrences of a passage go.

Method, for windows of 35 words:

1. *Index* the non-overlapping blocks of 18 words of each document.  Any window
   of 35 words holds one such block whole, wherever the window starts.
2. *Probe* the index with every rolling window of 18 words.  A block that occurs
   twice in the corpus is an anchor.
3. *Extend* each anchor to every window around it and keep the windows whose
   exact word sequence occurs twice.  Their union is the set of maximal exact
   repeats, which is cut out.

Documents are grouped into chunks of a few megabytes, and chunks ask buckets of
the hash space which of their hashes are repeated.  A chunk sends a hash at most
twice, so a passage shared by a third of the corpus puts no more rows into its
bucket than there are chunks.  Questions and answers are packed arrays; texts
are shuffled once and that shuffle is read again by the later steps.
"""

from __future__ import annotations

import math
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commentlab.llm.rolling import rolling_hashes, text_starts
from commentlab.sources.tables import table

WINDOW = 35
CHUNK_BYTES = 4 << 20
BUCKET_BYTES = 12 << 20

_ASK_BLOCKS = "bucket long, chunk long, blocks binary, probes binary"
_ASK_WINDOWS = "bucket long, chunk long, probes binary"
_ANSWER = "chunk long, bucket long, hits binary"
_OTHER_BASE = np.uint64(0xC2B2AE3D27D4EB4F)
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def _words(texts: pa.ChunkedArray) -> list[list[bytes]]:
    """The words of each text: runs of bytes other than space, tab to carriage return."""
    return [t.split() if t else [] for t in texts.to_pylist()]


def _word_hashes(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of all texts in a row, and the offset of each text's first word."""
    offsets = np.zeros(len(words) + 1, np.int64)
    np.cumsum([len(w) for w in words], out=offsets[1:])
    digest = xxhash.xxh3_64_intdigest
    hashes = np.fromiter((digest(w) for doc in words for w in doc), np.uint64, int(offsets[-1]))
    return hashes, offsets


def _at_most_twice(keys: np.ndarray) -> np.ndarray:
    """The sorted keys, with those that occur more often kept twice."""
    keys = np.sort(keys)
    keep = np.ones(len(keys), bool)
    keep[2:] = keys[2:] != keys[:-2]
    return keys[keep]


def _binary(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """A binary column whose rows are the slices of ``values`` between the cuts."""
    ends = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(cuts) - 1, [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(values.tobytes())]
    )


def _flat(column: pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """All values of a packed binary column, and how many each row holds."""
    rows = column.to_pylist()
    size = np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(rows), dtype), np.array([len(r) // size for r in rows], np.int64)


def _block_keys(hashes: np.ndarray, offsets: np.ndarray, block: int, buckets: int):
    """Keys ``bucket << 32 | remainder`` of the rolling blocks, and which are aligned."""
    rolled = rolling_hashes(hashes, block)
    inside, place = text_starts(offsets, block, len(rolled))
    keys = ((rolled >> _HALF) % np.uint64(buckets) << _HALF) | (rolled & _LOW)
    return keys, inside, inside & (place % block == 0)


def _window_keys(hashes: np.ndarray, offsets: np.ndarray, window: int, buckets: int):
    """Bucket and 64-bit remainder of every window, from two independent hashes."""
    rolled = rolling_hashes(hashes, window)
    bucket = rolling_hashes(hashes, window, _OTHER_BASE) % np.uint64(buckets)
    inside, place = text_starts(offsets, window, len(rolled))
    return bucket, rolled, inside, place


def _group_twice(bucket: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted (bucket, value) pairs, those that occur more than twice kept twice."""
    order = np.lexsort((value, bucket))
    bucket, value = bucket[order], value[order]
    keep = np.ones(len(value), bool)
    keep[2:] = (value[2:] != value[:-2]) | (bucket[2:] != bucket[:-2])
    return bucket[keep], value[keep]


def _ask_blocks(block: int, buckets: int):
    def ask(docs: pa.Table) -> pa.Table:
        hashes, offsets = _word_hashes(_words(docs["text"]))
        keys, inside, aligned = _block_keys(hashes, offsets, block, buckets)
        probes = _at_most_twice(keys[inside])
        blocks = np.unique(keys[aligned])
        ids = np.unique(probes >> _HALF)
        edge = np.append(ids, ids[-1:] + np.uint64(1)) << _HALF
        cut = lambda v: np.searchsorted(v, edge) if len(ids) else np.zeros(1, np.int64)
        return pa.table(
            {
                "bucket": ids.astype(np.int64),
                "chunk": np.full(len(ids), docs["chunk"][0].as_py(), np.int64),
                "blocks": _binary((blocks & _LOW).astype(np.uint32), cut(blocks)),
                "probes": _binary((probes & _LOW).astype(np.uint32), cut(probes)),
            }
        )

    return ask


def _answers(part: pa.Table, asked: str, dtype) -> pa.Table:
    """Tell each chunk which of the hashes it asked about occur at least twice."""
    probes = np.sort(_flat(part["probes"], dtype)[0])
    repeated = np.unique(probes[1:][probes[1:] == probes[:-1]])
    values, counts = _flat(part[asked], dtype)
    place = np.searchsorted(repeated, values)
    hit = repeated[np.minimum(place, len(repeated) - 1)] == values if len(repeated) else np.zeros(len(values), bool)
    row = np.repeat(np.arange(len(counts)), counts)[hit]
    cuts = np.searchsorted(row, np.arange(len(counts) + 1))
    return pa.table(
        {"chunk": part["chunk"], "bucket": part["bucket"], "hits": _binary(values[hit], cuts)}
    ).filter(pa.array(np.diff(cuts) > 0))


def _answer_blocks(part: pa.Table) -> pa.Table:
    return _answers(part, "blocks", np.uint32)


def _answer_windows(part: pa.Table) -> pa.Table:
    return _answers(part, "probes", np.uint64)


def _ask_windows(window: int, buckets: int):
    block = (window + 1) // 2

    def ask(docs: pa.Table, anchors: pa.Table) -> pa.Table:
        if not docs.num_rows or not anchors.num_rows:
            return pa.table({"bucket": pa.array([], pa.int64()), "chunk": pa.array([], pa.int64()), "probes": pa.array([], pa.binary())})
        hashes, offsets = _word_hashes(_words(docs["text"]))
        keys, _, aligned = _block_keys(hashes, offsets, block, buckets)
        found, counts = _flat(anchors["hits"], np.uint32)
        where = np.repeat(anchors["bucket"].to_numpy().astype(np.uint64), counts)
        anchor = np.zeros(len(hashes) + block, bool)
        anchor[: len(keys)] = aligned & np.isin(keys, where << _HALF | found)
        bucket, value, inside, place = _window_keys(hashes, offsets, window, buckets)
        # The block a window surely holds is the first aligned one at or after its start.
        first = np.arange(len(value)) + (-place) % block
        near = inside & anchor[first]
        bucket, value = _group_twice(bucket[near], value[near])
        ids, cuts = np.unique(bucket, return_index=True)
        return pa.table(
            {
                "bucket": ids.astype(np.int64),
                "chunk": np.full(len(ids), docs["chunk"][0].as_py(), np.int64),
                "probes": _binary(value, np.append(cuts, len(value))),
            }
        )

    return ask


def _cut(window: int, buckets: int):
    def cut(docs: pa.Table, repeats: pa.Table) -> pa.Table:
        words = _words(docs["text"])
        removed = np.zeros(len(words), np.int64)
        total = np.array([len(w) for w in words], np.int64)
        if repeats.num_rows:
            hashes, offsets = _word_hashes(words)
            _, value, inside, _ = _window_keys(hashes, offsets, window, buckets)
            starts = np.flatnonzero(inside & np.isin(value, _flat(repeats["hits"], np.uint64)[0]))
            depth = np.zeros(len(hashes) + 1, np.int64)
            depth[starts] += 1
            depth[starts + window] -= 1
            gone = np.cumsum(depth) > 0
            removed = np.where(total > 0, np.add.reduceat(gone, offsets[:-1], dtype=np.int64), 0)
            for i in np.flatnonzero(removed):
                keep = ~gone[offsets[i] : offsets[i + 1]]
                words[i] = list(compress(words[i], keep.tolist()))
        return pa.table(
            {
                "row": docs["row"],
                "text": docs["text"],
                "n_words": total,
                "n_removed": removed,
                "kept_text": pa.array([b" ".join(w) for w in words], pa.binary()),
            }
        )

    return cut


def remove_repeated_passages(docs: DataFrame, text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``: the remaining
    words joined by single spaces.

    Words are runs of characters other than ASCII white space, compared as they
    are.  A null or empty text has no words and an empty ``kept_text``; a
    document shorter than the window loses nothing.  Rows that repeat count as
    documents of their own, so their long passages repeat each other.  Columns
    of ``docs`` that have the name of a new column are replaced.  An empty table
    gives an empty result.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    new = ("n_words", "n_removed", "kept_text")
    carried = [c for c in docs.columns if c not in new and c != text_col]
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    chunks = max(1, math.ceil(size / CHUNK_BYTES))
    buckets = max(1, math.ceil(size / BUCKET_BYTES))
    block = (window + 1) // 2
    source = docs.select(
        F.pmod(F.xxhash64(*carried, text_col), F.lit(chunks)).alias("chunk"),
        F.struct(F.lit(0).alias("_"), *[F.col(c) for c in carried]).alias("row"),
        F.col(text_col).cast("binary").alias("text"),
    )
    chunked = source.groupBy("chunk")
    anchors = (
        chunked.applyInArrow(_ask_blocks(block, buckets), _ASK_BLOCKS)
        .groupBy("bucket")
        .applyInArrow(_answer_blocks, _ANSWER)
    )
    repeats = (
        chunked.cogroup(anchors.groupBy("chunk"))
        .applyInArrow(_ask_windows(window, buckets), _ASK_WINDOWS)
        .groupBy("bucket")
        .applyInArrow(_answer_windows, _ANSWER)
    )
    schema = T.StructType(
        [
            source.schema["row"],
            T.StructField("text", T.BinaryType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
            T.StructField("kept_text", T.BinaryType()),
        ]
    )
    kept = chunked.cogroup(repeats.groupBy("chunk")).applyInArrow(_cut(window, buckets), schema)
    return kept.select(
        *[
            F.col("text").cast("string").alias(c) if c == text_col else F.col("row").getField(c).alias(c)
            for c in docs.columns
            if c not in new
        ],
        "n_words",
        "n_removed",
        F.col("kept_text").cast("string").alias("kept_text"),
    )


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once passages of 35 repeated words are cut:
    ``doc_id, n_words, n_removed, kept_sha256``."""
    kept = remove_repeated_passages(table(spark, root, "documents").select("doc_id", "text"))
    return kept.select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )

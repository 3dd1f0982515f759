"""Byte-level BPE token ids of whole texts, and texts back from ids.

A text is split by the vocabulary's pattern, and the byte pairs of each piece
are merged in the order of their ranks, without special tokens.  Ids are kept
packed, as little-endian unsigned 32-bit integers: the form training jobs read,
and a quarter of the rows' size as arrays of longs.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commentlab.sources.tables import table

#: The split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Longer runs of white space are cut out of a text first: the pattern, which looks ahead
#: of each, would run out of stack.
LONG_BLANKS = 100_000
_BLANK = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def read_ranks(path: str) -> dict[bytes, int]:
    """The pieces of a rank file, each line a base64 piece and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def default_ranks() -> dict[bytes, int]:
    """The ranks of the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def _encoding(ranks: dict[bytes, int], pattern: str = PATTERN) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _encoder(ranks: dict[bytes, int]):
    """A function from a text to its packed ids."""
    pieces = _encoding(ranks)
    whole = _encoding(ranks, r"(?s).+")
    long_run = re.compile(f"{_BLANK}{{{LONG_BLANKS},}}")
    pack = lambda encoding, text: encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes() if text else b""

    def encode(text: str | None) -> bytes:
        if not text or len(text) < LONG_BLANKS:
            return pack(pieces, text)
        parts, at = [], 0
        for run in long_run.finditer(text):
            # Such a run is one piece, but for its last character if anything follows.
            end = run.end() - (run.end() < len(text))
            parts += [pack(pieces, text[at : run.start()]), pack(whole, text[run.start() : end])]
            at = end
        return b"".join([*parts, pack(pieces, text[at:])])

    return encode


def _with_column(df: DataFrame, name: str, kind: T.DataType, run) -> DataFrame:
    """``df`` with column ``name``, computed per Arrow batch; a column of that name is replaced."""
    df = df.drop(name)
    schema = T.StructType([*df.schema.fields, T.StructField(name, kind)])

    def batches(parts):
        add = run()
        for part in parts:
            yield pa.RecordBatch.from_arrays([*part.columns, add(part)], [*part.schema.names, name])

    return df.mapInArrow(batches, schema)


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", out: str = "ids") -> DataFrame:
    """``docs`` with ``out``: the packed token ids of ``text_col``; none for a null or empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def start():
        packed = _encoder(shared.value)

        def add(part):
            return pa.array(map(packed, part.column(text_col).to_pylist()), pa.binary())

        return add

    return _with_column(docs, out, T.BinaryType(), start)


def decode(coded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids", out: str = "decoded") -> DataFrame:
    """``coded`` with ``out``: the bytes that the packed ids stand for; none for null ids."""
    shared = coded.sparkSession.sparkContext.broadcast(ranks)

    def start():
        pieces = {rank: piece for piece, rank in shared.value.items()}.__getitem__

        def add(part):
            packed = part.column(ids_col).to_pylist()
            return pa.array([b"".join(map(pieces, np.frombuffer(p or b"", "<u4").tolist())) for p in packed], pa.binary())

        return add

    return _with_column(coded, out, T.BinaryType(), start)


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count of each document and digests of its ids and of the decoded text:
    ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    ranks = default_ranks()
    coded = encode(table(spark, root, "documents").select("doc_id", "text"), ranks).drop("text")
    return decode(coded, ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

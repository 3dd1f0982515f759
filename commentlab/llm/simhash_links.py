"""Near-duplicate documents by SimHash fingerprints at a small bit distance.

Fingerprints at ``max_bits`` or fewer differing bits agree in at least one of
``max_bits + 1`` blocks of bits, so each distinct fingerprint is sent once per
block to the task of that block's value.  Inside a task the fingerprints are
sorted by Gray rank, where neighbours share long bit patterns.  Every eight
neighbours get an upper node that holds the bits they all share, every eight
nodes another one, and so on.  Two nodes are compared by the shared bits in
which they differ: beyond ``max_bits`` all their members are pruned at once.

A block value held by very many distinct fingerprints is dealt out in pieces,
and every two pieces meet in a task of their own, so no task holds more than
two pieces.  Tasks return a spanning forest of the links they find, never all
pairs; equal fingerprints are one node from the start.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.llm.components import component_roots
from commentlab.session import ensure_checkpoint_dir
from commentlab.sources.tables import table

SHINGLE_WORDS = 3
MAX_BITS = 3
PIECE = 16384
FAN_OUT = 8
_PAIRS_AT_ONCE = 1 << 14
_SEED = 42


def _fingerprint(text: bytes | None, shingle: int) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = [*accumulate(len(w) + 1 for w in words)]
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        hashes = np.array([digest(line, _SEED)], "<u8")
    else:
        hashes = np.fromiter(
            (digest(line[a : b - 1], _SEED) for a, b in zip([0, *ends], ends[shingle - 1 :])),
            "<u8",
            len(words) - shingle + 1,
        )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``id, fingerprint`` of every document, the 64 bits as a signed long.

    The letters A-Z are lower-cased; words are runs of characters other than
    ASCII white space.  A bit is set if it is set in more than half of the
    hashed shingles, repeats included.  A text of fewer words is one shingle;
    a null or blank text has fingerprint 0.
    """

    def run(batches):
        for batch in batches:
            prints = [_fingerprint(t, shingle) for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"id": batch.column("id"), "fingerprint": pa.array(prints, pa.int64())})

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        run, "id long, fingerprint long"
    )


def _gray_order(bits: np.ndarray) -> np.ndarray:
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return np.argsort(rank)


def _levels(bits: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per level, from leaves to top, the bits that are one and zero in all members of each node."""
    levels = [(bits, ~bits)]
    while len(levels[-1][0]) > FAN_OUT:
        starts = np.arange(0, len(levels[-1][0]), FAN_OUT)
        levels.append(tuple(np.bitwise_and.reduceat(x, starts) for x in levels[-1]))
    return levels


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of each pair; a group is labelled by its smallest member."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(label, label[label]):
            label = label[label]


def link_groups(bits: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of the distinct fingerprints, the index of one it is linked to,
    the same for all that are connected."""
    order = _gray_order(bits)
    levels = _levels(bits[order])
    label = np.arange(len(bits))
    i, j = np.triu_indices(len(levels[-1][0]))
    todo = [(len(levels) - 1, i, j)]
    child = np.arange(FAN_OUT)
    while todo:
        # Near pairs are stored by node and opened a few at a time, so that their
        # children, up to 64 a pair, never wait in memory.
        level, i, j = todo.pop()
        if len(i) > _PAIRS_AT_ONCE:
            todo.append((level, i[_PAIRS_AT_ONCE:], j[_PAIRS_AT_ONCE:]))
            i, j = i[:_PAIRS_AT_ONCE], j[:_PAIRS_AT_ONCE]
        one, zero = levels[level]
        near = np.bitwise_count(one[i] & zero[j] | zero[i] & one[j]) <= max_bits
        i, j = i[near], j[near]
        if level == 0:
            label = _merge(label, i, j)
            continue
        size = len(levels[level - 1][0])
        a = (i[:, None, None] * FAN_OUT + child[:, None]).repeat(FAN_OUT, 2).ravel()
        b = (j[:, None, None] * FAN_OUT + child).repeat(FAN_OUT, 1).ravel()
        real = (a <= b) & (b < size)
        todo.append((level - 1, a[real], b[real]))
    linked = np.empty_like(label)
    linked[order] = order[label]
    return linked


def _links(max_bits: int):
    def run(part: pa.Table) -> pa.Table:
        bits = part["fingerprint"].to_numpy().view(np.uint64)
        turn = np.uint64(part["turn"][0].as_py())
        if turn:
            bits = bits >> turn | bits << np.uint64(64) - turn
        nodes = part["node"].to_numpy()
        to = nodes[link_groups(bits, max_bits)]
        apart = nodes != to
        return pa.table({"a": nodes[apart], "b": to[apart]})

    return run


def near_duplicate_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``id, fingerprint, component_id`` for rows ``id, fingerprint``.

    Two rows are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id that can be reached over links,
    the row's own included.  A row with a null id links nothing: it gets the
    group of the rows with an equal fingerprint, else null.
    """
    if not 1 <= max_bits < 16:
        raise ValueError("max_bits is from 1 to 15")
    ensure_checkpoint_dir(prints.sparkSession)
    prints = prints.checkpoint()
    named = prints.groupBy("fingerprint").agg(F.min("id").alias("node")).checkpoint()
    nodes = named.filter("node is not null")
    width = 64 // (max_bits + 1)
    blocks = nodes.select(
        "fingerprint", "node", F.explode(F.array(*[F.lit(width * k) for k in range(max_bits + 1)])).alias("turn")
    ).withColumn("block", F.expr(f"shiftrightunsigned(fingerprint, turn) & {(1 << width) - 1}L"))
    # At most one block value in PIECE rows is crowded, which bounds the broadcast.
    crowded = (
        blocks.groupBy("turn", "block")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > PIECE)
        .select("turn", "block", F.ceil(F.col("n") / PIECE).cast("int").alias("pieces"))
    )
    tasks = max(1, math.ceil(nodes.count() / PIECE))
    piece = F.pmod(F.xxhash64("fingerprint"), F.col("pieces")).cast("int")
    dealt = (
        blocks.join(F.broadcast(crowded), ["turn", "block"], "left")
        .withColumn("piece", piece)
        .withColumn(
            "task",
            F.when(
                F.col("pieces").isNull(),
                F.array(F.struct(F.pmod(F.xxhash64("block"), F.lit(tasks)).alias("at"), F.lit(-1).alias("s"), F.lit(-1).alias("t"))),
            ).otherwise(
                F.transform(
                    F.sequence(F.lit(0), F.coalesce("pieces", F.lit(1)) - 1),
                    lambda other: F.struct(
                        F.col("block").alias("at"), F.least("piece", other).alias("s"), F.greatest("piece", other).alias("t")
                    ),
                )
            ),
        )
        .select("fingerprint", "node", "turn", F.explode("task").alias("task"))
    )
    links = (
        dealt.select("fingerprint", "node", "turn", "task.*")
        .groupBy("turn", "at", "s", "t")
        .applyInArrow(_links(max_bits), "a long, b long")
    )
    roots = component_roots(links)
    groups = (
        named.join(roots, "node", "left")
        .select("fingerprint", F.coalesce("root", "node").alias("component_id"))
        .checkpoint()
    )
    return prints.join(groups, "fingerprint").select("id", "fingerprint", "component_id")


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of each document and the near-duplicate group it is in:
    ``doc_id, fingerprint`` (hex), ``component_id``."""
    groups = near_duplicate_groups(simhash(table(spark, root, "documents")))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )

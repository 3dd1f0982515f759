"""SimHash fingerprints and groups against a plain comparison of all pairs."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
import xxhash

from commentlab.llm import simhash_links
from commentlab.llm.components import component_roots
from commentlab.llm.simhash_links import near_duplicate_groups, simhash, simhash_components


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(rows, bits):
    group = {i: i for i, _ in rows}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in rows:
        for j, b in rows:
            if i < j and ((a ^ b) & (2**64 - 1)).bit_count() <= bits:
                x, y = find(i), find(j)
                group[max(x, y)] = min(x, y)
    return {i: find(i) for i, _ in rows}


def test_fingerprints(spark):
    # Made-up texts with odd white space, letters beyond ASCII, and repeats.
    texts = [None, "", " \t", "One", "one two", "A b C d", "É b\nc  d e é", "x " * 500, "a b c a b c a b c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: r.fingerprint % 2**64 for r in simhash(docs).collect()}
    assert got == {i: plain_fingerprint(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("piece, bits", [(16384, 3), (40, 3), (40, 1), (16384, 6)])
def test_groups_match_all_pairs(spark, monkeypatch, piece, bits):
    monkeypatch.setattr(simhash_links, "PIECE", piece)
    rng = random.Random(piece + bits)
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = [0, 2**64 - 1, 7] + [rng.getrandbits(64) for _ in range(60)]
    for _ in range(260):
        value = rng.choice(centres)
        for _ in range(rng.randrange(7)):
            value ^= 1 << rng.randrange(64)
        prints.append(value)
    rows = [(i, int(np.uint64(p).astype(np.int64))) for i, p in enumerate(prints)]
    df = spark.createDataFrame(rows, "id long, fingerprint long").repartition(3)
    got = {r.id: r.component_id for r in near_duplicate_groups(df, bits).collect()}
    assert got == plain_groups(rows, bits)


def test_long_path_and_hub_are_one_component(spark):
    links = [(i, i + 1) for i in range(1, 70)] + [(5, i) for i in range(100, 160)] + [(900, 901), (7, 7)]
    roots = dict(component_roots(spark.createDataFrame(links, "a long, b long")).collect())
    assert roots == {i: 1 for i in [*range(2, 71), *range(100, 160)]} | {901: 900}


def test_rows_without_id_and_empty_table(spark):
    df = spark.createDataFrame([(None, 5), (None, 99999), (3, 99998)], "id long, fingerprint long")
    assert sorted(near_duplicate_groups(df).collect(), key=str) == sorted(
        [(3, 99998, 3), (None, 5, None), (None, 99999, None)], key=str
    )
    assert near_duplicate_groups(df.limit(0)).collect() == []


def test_job_gives_one_row_per_document(spark, tmp_path):
    texts = ["A b c d", "a B c D", "", None, "q w e r t y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in simhash_components(spark, str(tmp_path)).collect()}
    assert [rows[i].component_id for i in range(5)] == [0, 0, 2, 2, 4]
    assert rows[2].fingerprint == "0" * 16 and len(rows[0].fingerprint) == 16


def test_crowded_fingerprints_are_linked_in_little_memory():
    # Made-up fingerprints: many in which no bit is shared by eight neighbours, and a few close ones.
    bits = np.random.default_rng(5).integers(0, 2**63, 30_000).astype(np.uint64)
    bits = np.unique(np.concatenate([bits, bits[:100] ^ np.uint64(5)]))
    tracemalloc.start()
    try:
        linked = simhash_links.link_groups(bits, 3)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(np.unique(linked)) == len(bits) - 100
    assert peak < 100 << 20

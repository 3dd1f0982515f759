"""Fingerprints of paragraph multisets: equality, updates and likeness."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from commentlab.llm.multiset_fingerprint import add, fingerprints, likeness, subtract, to_text


def test_order_updates_and_likeness(spark):
    rng = random.Random(5)
    # Made-up paragraphs; a is compared with its reverse, its halves and a half-changed copy.
    lines = [f"paragraph {i} {rng.random()}" for i in range(200)]
    a, half, rest = "\n".join(lines), "\n".join(lines[:100]), "\n".join(lines[100:])
    mixed = half + "\n" + "\n".join(f"other {i}" for i in range(100))
    texts = {"a": a, "b": "\n\n".join(reversed(lines)), "half": half, "rest": rest, "mixed": mixed}
    found = fingerprints(spark.createDataFrame([*texts.items()], "name string, text string"))
    v = found.groupBy().pivot("name", [*texts]).agg(F.first("fingerprint"))
    c = F.col
    row = v.select(
        (c("a") == c("b")).alias("order"),
        (add(c("half"), c("rest")) == c("a")).alias("insert"),
        (subtract(c("a"), c("rest")) == c("half")).alias("delete"),
        likeness(c("a"), c("b")).alias("same"),
        likeness(c("a"), c("mixed")).alias("mixed"),
        likeness(c("half"), c("rest")).alias("apart"),
        (c("a") == c("mixed")).alias("equal"),
        F.length(to_text(c("a"))).alias("size"),
    ).first()
    assert row.order and row.insert and row.delete and row.same == 1 and not row.equal and row.size == 1008
    assert 0.3 < row.mixed < 0.7 and row.apart < 0.25


def test_repeats_count_and_blank_texts_are_zero(spark):
    texts = [None, "", " \n ", "a", "a\na", "a\n" * 40_000]
    df = fingerprints(spark.createDataFrame(list(enumerate(texts)), "i int, text string"))
    rows = [r.f for r in df.select("i", to_text(F.col("fingerprint")).alias("f")).orderBy("i").collect()]
    assert rows[0] == rows[1] == rows[2] == "0" * 1008
    assert len(set(rows[2:])) == 4

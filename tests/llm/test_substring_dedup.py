"""Passage removal against a brute-force count of every window."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from commentlab.llm import substring_dedup
from commentlab.llm.substring_dedup import remove_repeated_passages


def brute_force(texts, window):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


def invented_texts(seed):
    """Made-up word salad with shared passages, copies, blanks and odd white space."""
    rng = random.Random(seed)
    word = lambda: rng.choice("ab cd é ef gh x I i . ,".split(" ")) + str(rng.randrange(40))
    passage = [word() for _ in range(60)]
    texts = [None, "", "  \n", "one", " ".join(passage[:35]), " ".join(passage[:34])]
    for _ in range(60):
        w = [word() for _ in range(rng.randrange(120))]
        if rng.random() < 0.5:
            a, n, at = rng.randrange(30), rng.randrange(20, 60), rng.randrange(len(w) + 1)
            w[at:at] = passage[a : a + n]
        texts.append(rng.choice([" ", "\t", " \r\n"]).join(w))
    texts += [texts[9], texts[9], "again " * 100]
    return texts


@pytest.mark.parametrize("window", [2, 7, 35])
def test_matches_brute_force_over_many_chunks(spark, monkeypatch, window):
    monkeypatch.setattr(substring_dedup, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 5000)
    texts = invented_texts(window)
    docs = spark.createDataFrame(
        [(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, chunk string, n_words int"
    )
    got = {r.doc_id: r for r in remove_repeated_passages(docs, window=window).collect()}
    want = brute_force(texts, window)
    assert len(got) == len(texts)
    for i, expected in enumerate(want):
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == expected
        assert got[i].text == texts[i] and got[i].chunk == "x"


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).collect() == []

"""Rankings from the two trees against scores of every pair."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from commentlab.llm import lexical_search
from commentlab.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def rank_all_pairs(docs, items, k):
    counted = [(i, Counter(words), len(words)) for i, words in ((i, terms(t)) for i, t in docs) if words]
    n, total = len(counted), sum(size for *_, size in counted)
    held = Counter(t for _, count, _ in counted for t in count)
    found = []
    for item, text in set(items):
        scores = []
        for doc, count, size in counted:
            length = 100 - 25 + (25 * size * n) // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 12 * length))
                for t in terms(text)
                if t in count
            )
            if score > 0:
                scores.append((-score, doc is not None, doc))
        ranked = sorted(scores)[:k]
        found += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(ranked, 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("terms_per_pass", [1 << 16, 40])
def test_rankings_are_exact(spark, monkeypatch, terms_per_pass):
    monkeypatch.setattr(lexical_search, "TERMS_PER_PASS", terms_per_pass)
    monkeypatch.setattr(lexical_search, "_CELLS", 3000)
    rng = random.Random(1)
    words = ["".join(rng.choices("abÄé漢Z9", k=rng.randrange(1, 5))) for _ in range(150)]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", "-", "\n", "_ "]) for _ in range(n))
    docs = [(i, text(int(rng.paretovariate(0.8)) + 1)) for i in range(400)]
    # Ties, repeated rows, a very long text and texts without terms.
    docs += [(500 + i, docs[3][1]) for i in range(30)] + [docs[7]] * 3 + [(None, docs[9][1]), (900, text(20000)), (901, None), (902, " -- ")]
    items = [(i, text(rng.randrange(1, 12))) for i in range(40)]
    items += [items[0], (40, docs[3][1]), (41, None), (42, ""), (43, "unheardof"), (1, items[2][1])]
    got = rank_documents(
        # Made-up columns with the names of the result.
        spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, rank int"),
        k=7,
    )
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == rank_all_pairs(docs, items, 7)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []

"""The rollup against totals counted afresh after every batch."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from commentlab.llm.token_rollup import commit_batch, token_totals

SCHEMA = "change string, source string, lang string, tokenizer string, n_tokens long, old_tokenizer string, old_tokens long, documents int"


def test_totals_equal_a_fresh_count(spark, tmp_path):
    rng = random.Random(2)
    path, corpus = str(tmp_path / "rollup"), {}
    assert token_totals(spark, path).collect() == []
    for batch in range(4):
        changes = []
        for doc in range(80):
            site = (rng.choice(["a", "b", None]), "en") if doc not in corpus else corpus[doc][:2]
            old = corpus.get(doc, (None,) * 4)[2:]
            new = (f"v{batch}", rng.choice([0, 5, 9]))
            kind = "insert" if doc not in corpus else rng.choice(["delete", "revise", None])
            if kind:
                changes.append((kind, *site, *new, *old, 7))
            if kind == "delete":
                del corpus[doc]
            elif kind:
                corpus[doc] = (*site, *new)
        frame = spark.createDataFrame(changes, SCHEMA)
        for _ in range(1 + batch % 2):
            commit_batch(frame, path, f"batch {batch}")
        documents, tokens = Counter(), Counter()
        for source, lang, version, n in corpus.values():
            documents[source, lang, version] += 1
            tokens[source, lang, version] += n
        got = {tuple(r)[:3]: tuple(r)[3:] for r in token_totals(spark, path).collect()}
        assert got == {k: (documents[k], tokens[k]) for k in documents}


def test_unknown_change_commits_nothing(spark, tmp_path):
    path = str(tmp_path / "rollup")
    with pytest.raises(Exception, match="unknown change"):
        commit_batch(spark.createDataFrame([("move", "a", "en", "v", 1, "v", 1, 1)], SCHEMA), path, "x")
    assert token_totals(spark, path).collect() == []

"""The tagger against all ways to tag short texts, and document scores on held-out texts."""

from __future__ import annotations

import random
from itertools import product

import numpy as np

from commentlab.llm.toxic_spans import _chain, _loss, document_toxicity, fit_tagger, tag_documents


def brute_force(weights, steps):
    """Each word's probability and the log normaliser, from the weights of all 2^n taggings."""
    total, toxic = 0.0, np.zeros(len(weights))
    for tags in product((0, 1), repeat=len(weights)):
        links = [steps[0] if tags[0] else 0.0] + [{(0, 0): 0.0, (0, 1): steps[1], (1, 0): steps[2], (1, 1): steps[3]}[p] for p in zip(tags, tags[1:])]
        weight = np.exp(sum(links) + np.dot(weights, tags))
        total += weight
        toxic += weight * np.array(tags)
    return toxic / total, np.log(total)


def test_probabilities_match_all_taggings():
    rng = np.random.default_rng(2)
    steps = rng.normal(size=4)
    texts = [rng.normal(0, 2, n) for n in (1, 7, 2, 1, 10, 3)]
    first = np.concatenate([np.arange(len(t)) == 0 for t in texts])
    toxic, scale, _ = _chain(np.concatenate(texts), first, steps)
    want = [brute_force(t, steps) for t in texts]
    np.testing.assert_allclose(toxic, np.concatenate([p for p, _ in want]), rtol=1e-9)
    np.testing.assert_allclose(np.add.reduceat(scale, np.flatnonzero(first)), [z for _, z in want], rtol=1e-9)


def test_the_slope_is_that_of_the_loss():
    rng = np.random.default_rng(3)
    numbers, tags = rng.integers(0, 4, 30), rng.integers(0, 2, 30)
    first = np.isin(np.arange(30), [0, 1, 12])
    model = rng.normal(size=8)
    slope = _loss(numbers, tags, first, model)[1:]
    for k, unit in enumerate(np.eye(8) * 1e-5):
        change = _loss(numbers, tags, first, model + unit)[0] - _loss(numbers, tags, first, model - unit)[0]
        assert abs(change / 2e-5 - slope[k]) < 1e-5


def test_passages_are_learnt_from_labelled_words(spark):
    # Texts made up for this test, with a harmless word in place of insults.
    rows = [("you are a grumble grumble today", bytes([0, 0, 0, 1, 1, 0]))] * 9 + [("have a fine day today", bytes(5)), (None, b""), ("", b"")] * 9
    tagger = fit_tagger(spark.createDataFrame(rows, "text string, tags binary"))
    docs = spark.createDataFrame([(1, "What  a\n(Grumble) GRUMBLE, day"), (2, None), (3, ""), (4, "a day")], "id int, text string")
    spans = {r.id: [(s["start"], s["end"]) for s in r.spans] for r in tag_documents(docs, tagger).collect()}
    assert spans == {1: [(8, 26)], 2: [], 3: [], 4: []}


def write_tables(docs, labels, path):
    docs.write.parquet(f"{path}/documents.parquet")
    labels.write.parquet(f"{path}/labels.parquet")


def test_held_out_documents_are_told_apart(spark, tmp_path):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    rows = []
    for i in range(800):
        text = rng.choices(words, k=rng.randrange(1, 60))
        toxic = int(i % 6 == 0)
        for _ in range(2 * toxic):
            text.insert(rng.randrange(len(text) + 1), rng.choice(["grumble", "Piffle!", "humbug"]))
        rows.append((i, " ".join(text), toxic))
    rows += [(1000, None, None), (1001, "", None), (1002, "grumble " * 50_000, None), (None, "humbug", None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int")
    write_tables(docs, labels, tmp_path / "all")
    found = {r.doc_id: r for r in document_toxicity(spark, str(tmp_path / "all")).collect()}
    assert len(found) == len(rows)
    held_out = [(found[i].predicted, t) for i, _, t in rows if found[i].held_out and t is not None]
    assert len(held_out) > 100 and np.mean([p == t for p, t in held_out]) > 0.98
    assert [found[i].predicted for i in (1000, 1001, 1002, None)] == [0, 0, 1, 1]
    # Labels of held-out documents must not change a score.
    turned = labels.selectExpr("doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) as toxic")
    write_tables(docs, turned, tmp_path / "turned")
    assert {r.doc_id: r.score for r in document_toxicity(spark, str(tmp_path / "turned")).collect()} == {i: r.score for i, r in found.items()}


def test_without_labels_or_documents(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    write_tables(docs, labels, tmp_path / "a")
    assert [r.score for r in document_toxicity(spark, str(tmp_path / "a")).collect()] == [0.0, 0.0]
    write_tables(docs.limit(0), labels, tmp_path / "b")
    assert document_toxicity(spark, str(tmp_path / "b")).collect() == []

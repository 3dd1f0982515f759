"""Spelling correction against a brute-force search, and lexicon sentiment cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from commentlab.operators import enrich
from commentlab.plans import enrich_jobs
from commentlab.plans.common import corpus_tokens
from datasets import data_root

DICTIONARY = [
    ("the", 10), ("ten", 2), ("then", 4), ("them", 4), ("than", 3), ("spelling", 5),
    ("speling", 1), ("word", 7), ("world", 7), ("sword", 1), ("a", 50), ("i", 40),
    ("café", 3), ("Ok", 2), ("abc", 1), ("acb", 1), ("bca", 1), ("longerword", 1),
]
TOKENS = [
    "teh", "the", "thn", "wrod", "wordl", "spleling", "speling", "xyz", "", "b", "ab", "ca",
    "cafe", "caf", "ok", "OK", "longrword", "lonegrwordd", "qqqqqqqqqqqqqqqqqqq", "théo", "worlds",
    "a", "aa", "tehn", "thme",
]


def brute_force(token, dictionary):
    freq = dict(dictionary)
    if token in freq:
        return token, 0
    e1 = enrich.edits1(token)
    known1 = [w for w in e1 if w in freq]
    if known1:
        return min(known1, key=lambda w: (-freq[w], w)), 1
    e2 = {x for u in e1 for x in enrich.edits1(u)}
    known2 = [w for w in e2 if w in freq]
    if known2:
        return min(known2, key=lambda w: (-freq[w], w)), 2
    return token, None


def test_spell_correct_matches_brute_force(spark):
    words = spark.createDataFrame([(t,) for t in TOKENS + TOKENS[:5]] + [(None,)], "token string")
    dictionary = spark.createDataFrame(DICTIONARY, "word string, freq long")
    got = {r["token"]: (r["correction"], r["edits"]) for r in enrich.spell_correct(words, dictionary).collect()}
    want = {t: brute_force(t, DICTIONARY) for t in TOKENS}
    assert got == want


def test_swap_counts_as_one_edit(spark):
    words = spark.createDataFrame([("teh",)], "token string")
    dictionary = spark.createDataFrame([("the", 10), ("ten", 2)], "word string, freq long")
    assert enrich.spell_correct(words, dictionary).first().asDict() == {"token": "teh", "correction": "the", "edits": 1}


def test_deletion_variants(spark):
    df = spark.createDataFrame([("abc",), ("",)], "w string")
    got = [sorted(r["v"]) for r in df.select(enrich.deletion_variants(F.col("w")).alias("v")).collect()]
    assert got == [sorted(["abc", "bc", "ac", "ab", "a", "b", "c"]), [""]]


LEXICON = [
    ("good", "word", 0.7, 0.6, None),
    ("good", "word", 0.5, 0.6, None),
    ("bad", "word", -0.7, 0.6, None),
    ("very", "intensifier", 0.2, 0.3, 1.3),
    ("not", "negation", 0.0, 0.0, None),
]


@pytest.mark.parametrize(
    "tokens, polarity, hits",
    [
        (["a", "good", "day"], 0.6, 1),
        (["very", "good"], 0.78, 1),
        (["not", "good"], -0.3, 1),
        (["not", "very", "good"], -0.39, 1),
        (["very", "bad", "good"], (-0.91 + 0.6) / 2, 2),
        (["nothing", "here"], 0.0, 0),
        ([], 0.0, 0),
    ],
)
def test_sentiment_cases(spark, tokens, polarity, hits):
    rows = spark.createDataFrame([("s", "1", tokens)], "split string, id string, tokens array<string>")
    lexicon = spark.createDataFrame(
        LEXICON, "word string, kind string, polarity double, subjectivity double, intensity double"
    )
    got = enrich.sentiment_polarity(rows, lexicon).first()
    assert got["polarity"] == pytest.approx(polarity)
    assert got["hits"] == hits


def test_intensity_is_clipped(spark):
    rows = spark.createDataFrame([("s", "1", ["very", "great"])], "split string, id string, tokens array<string>")
    lexicon = spark.createDataFrame(
        [("great", "word", 0.9, 0.5, None), ("very", "intensifier", 0.2, 0.3, 1.3)],
        "word string, kind string, polarity double, subjectivity double, intensity double",
    )
    assert enrich.sentiment_polarity(rows, lexicon).first()["polarity"] == pytest.approx(1.0)


def test_corrections_keep_order(spark):
    rows = spark.createDataFrame(
        [("s", "1", ["teh", "word", "teh"]), ("s", "2", [])], "split string, id string, tokens array<string>"
    )
    fixes = spark.createDataFrame([("teh", "the")], "token string, correction string")
    got = {r["id"]: r["tokens"] for r in enrich.apply_corrections(rows, fixes).collect()}
    assert got == {"1": ["the", "word", "the"], "2": []}


def test_corrected_text_keeps_its_punctuation(spark):
    rows = spark.createDataFrame([("test", "1", "Teh word, (teh world)!"), ("test", "2", "")], "split string, id string, text string")
    dictionary = spark.createDataFrame(DICTIONARY, "word string, freq long")
    got = {r["id"]: r["comment_text"] for r in enrich_jobs.correct_texts(rows, dictionary).collect()}
    assert got == {"1": "the word , ( the world ) !", "2": ""}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_correction_report_adds_up(spark, scale):
    root = data_root(scale)
    edits = {r["token"]: r["edits"] for r in enrich_jobs.spell_correct(spark, root).collect()}
    words = {}
    for row in corpus_tokens(spark, root).collect():
        for token in row["tokens"]:
            counts = words.setdefault((row["split"], edits[token]), {})
            counts[token] = counts.get(token, 0) + 1
    report = enrich_jobs.spell_correct_report(spark, root).collect()
    assert {(r["split"], r["edits"]): (r["words"], r["occurrences"]) for r in report} == {
        key: (len(counts), sum(counts.values())) for key, counts in words.items()
    }
    for split in {r["split"] for r in report}:
        assert sum(r["word_share"] for r in report if r["split"] == split) == pytest.approx(1)
        assert sum(r["occurrence_share"] for r in report if r["split"] == split) == pytest.approx(1)

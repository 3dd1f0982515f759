"""Benchmark items in documents: verbatim, with changed slots, and look-alikes."""

from __future__ import annotations

import random

from commentlab.llm import decontamination
from commentlab.llm.decontamination import find_benchmark_items

# Questions and texts made up for this test.
ITEM = "Anna has 12 apples and gives 5 apples to Tom before lunch. How many apples does Anna still have then?"
RENAMED = "Mia has 40 apples and gives 7 apples to Ben before lunch. How many apples does Mia still have then?"
MIXED = "Mia has 40 apples and gives 7 apples to Ben before lunch. How many apples does Ben still have then?"


def found(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id): r for r in find_benchmark_items(docs, bench).collect()}


def test_changed_values_are_found_if_they_agree(spark):
    filler = "some other words that say nothing at all here "
    texts = [filler + ITEM, filler * 3 + RENAMED + " " + filler, MIXED, filler * 9, None, "", ITEM.replace(" ", "\n "), ITEM[:30]]
    got = found(spark, texts, [ITEM, None, "", "too short", "What is the boiling point of water?"])
    assert {k: v.changed for k, v in got.items()} == {(0, 0): False, (1, 0): True, (6, 0): False}
    assert all(v.covered == 1 for v in got.values())


def test_copies_in_other_letter_case_are_found(spark):
    item = "The river Elbe flows past Dresden. The bridge there is 12 km from Pirna. Which Town does The Ferry reach first?"
    got = found(spark, [item, item.upper(), item.lower(), item.upper().replace("12", "15")], [item])
    assert {k: (v.covered, v.changed) for k, v in got.items()} == {
        (0, 0): (1, False), (1, 0): (1, False), (2, 0): (1, False), (3, 0): (1, True),
    }


def test_names_may_have_other_numbers_of_words(spark):
    other = RENAMED.replace("Mia", "Mary Ann Smith").replace("Ben", "Old Ben")
    got = found(spark, [other, other.replace("does Mary Ann Smith", "does Old Ben")], [ITEM])
    assert {k: (v.covered, v.changed) for k, v in got.items()} == {(0, 0): (1, True)}


def test_short_items_and_items_of_numbers_are_found_as_they_are(spark):
    numbers = "Add 14, 15, 16, 17, 18, 19, 20, 21 and 22."
    items = [numbers, "Define entropy.", "7 x 8 = ?", "Name Oslo, Rome, Paris, Bern, Kyiv, Riga, Minsk, Malta and Quito"]
    texts = [f"some words before {i} and after it" for i in items] + [numbers.replace("14", "13"), "define the entropy of 7 x 9", items[3].upper()]
    got = found(spark, texts, items)
    assert {k for k, v in got.items() if not v.changed and v.covered == 1} == {(0, 0), (1, 1), (2, 2), (3, 3), (6, 3)}


def test_every_verbatim_item_is_found_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 7)
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 7))) for _ in range(500)]
    items = [" ".join(rng.choices(words, k=rng.randrange(5, 40))) for _ in range(20)]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(40)]
    want = set()
    for k, item in enumerate(items):
        texts[2 * k] = texts[2 * k][:400] + " " + item + " " + texts[2 * k][400:]
        want.add((2 * k, k))
    assert set(found(spark, texts, items)) == want


def test_empty_tables(spark):
    assert found(spark, ["a b c d e f g h"], [None]) == {}
    docs = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    assert find_benchmark_items(docs, bench).collect() == []
    assert find_benchmark_items(bench.withColumnRenamed("item_id", "doc_id"), docs.withColumnRenamed("doc_id", "item_id")).collect() == []

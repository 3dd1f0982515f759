"""Documents that contain benchmark items, changed numbers, names and units included.

Texts are brought into canonical forms.  In the first, numbers, units and names
(runs of capitalised words) become typed placeholders, other words are lower-cased
and lose their punctuation.  In the second, names are plain words, so copies in
other letter case have the same form.  In the third nothing is a placeholder; it
holds what the others would say too little about: short items, and stretches of
numbers or names.  Every window of eight such tokens of a document is looked up
among the windows of the benchmark by hash.  Windows that lie on the same diagonal
of a document and an item are one finding.  It stands if it covers enough of the
item and if the placeholders agree: the same value in the item is always the
same value in the document, and the other way round.  So a question asked again
about other people and other amounts is found, and a chance match of sentence
patterns is not.
"""

from __future__ import annotations

import math
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.llm.rolling import rolling_hashes, text_starts
from commentlab.sources.tables import table

WINDOW = 8
#: Items with fewer tokens are only found as they are written, letter case and punctuation aside.
SHORTEST = 5
MIN_COVERED = 0.5
#: Benchmark items looked up in one pass over the documents; more take more passes.
ITEMS_PER_PASS = 50_000
_CACHED_WORDS = 1 << 18
#: Texts taken apart at a time, which bounds a task's memory.
_TEXTS_AT_ONCE = 256

_NUMBER = re.compile(r"[-+]?\d[\d.,:/]*")
_MEASURE = re.compile(r"[-+]?\d[\d.,:/]*([^\W\d_]{1,4})")
#: Units of length, mass, volume, time, money, speed, energy and data.
UNITS = frozenset(
    "mm cm km kg mg ml kb mb gb tb kwh mph kmh inch inches foot feet yard yards mile miles metre metres meter "
    "meters kilometre kilometres kilometer kilometers gram grams kilogram kilograms pound pounds ounce ounces ton "
    "tons tonne tonnes litre litres liter liters gallon gallons second seconds minute minutes hour hours day days "
    "week weeks month months year years dollar dollars cent cents euro euros degree degrees percent".split()
)
_EDGES = " \t\n!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»„“”‘’…–—¿¡"

_WORD, _SLOT, _NAME, _NOTHING = 0, 1, 2, 3
_WINDOWS = "id long, folded boolean, hash long, start int, size int, tokens int, slots array<string>"
#: Hashes share a bit by their first bits, so most windows are passed over without a search.
_SIEVE_BITS = 20


def _forms(word: str) -> tuple[int, int, int]:
    """A word's kind, the hash of its placeholder, if it has one, and that of its plain form."""
    core = word.strip(_EDGES)
    if not core:
        return _NOTHING, 0, 0
    lower = core.lower()
    if _NUMBER.fullmatch(core):
        kind, form = _SLOT, "<number>"
    elif _MEASURE.fullmatch(core):
        kind, form = _SLOT, "<quantity>"
    elif lower in UNITS:
        kind, form = _SLOT, "<unit>"
    elif core[0].isupper() and not core.isupper():
        kind, form = _NAME, "<name>"
    else:
        kind, form = _WORD, lower
    return kind, xxhash.xxh3_64_intdigest(form), xxhash.xxh3_64_intdigest(lower)


class _Forms(dict):
    """Word to its place in the arrays of kinds, templates and plain forms, worked out once per distinct word."""

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[tuple[int, int, int]] = []
        self.kinds, self.templates, self.plain = np.empty(0, np.int8), np.empty(0, np.uint64), np.empty(0, np.uint64)

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        self.new.append(_forms(word))
        return place

    def of(self, words: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Kinds and both hashes of the words of many texts, one after the other."""
        if len(self) > _CACHED_WORDS:
            self.forget()
        found = np.fromiter(map(self.__getitem__, chain.from_iterable(words)), np.int64, sum(map(len, words)))
        if self.new:
            kinds, templates, plain = zip(*self.new)
            self.kinds = np.append(self.kinds, np.array(kinds, np.int8))
            self.templates = np.append(self.templates, np.array(templates, np.uint64))
            self.plain = np.append(self.plain, np.array(plain, np.uint64))
            self.new = []
        return self.kinds[found], self.templates[found], self.plain[found]


def _windows(ids: list, texts: list, forms: _Forms, wanted: dict | None) -> pa.RecordBatch:
    """The windows of the texts in all forms; with ``wanted``, those whose hash it has for their form and size.

    A window with placeholders needs as many plain words, or it says too little; without
    ``wanted``, windows that fall short of this come in plain form, and a text
    shorter than a window is a single one.
    """
    words = [t.split() if t else [] for t in texts]
    kinds, templates, plain = forms.of(words)
    lengths = [*map(len, words)]
    first = np.cumsum([0, *lengths])
    of_word = np.repeat(np.arange(len(words)), lengths)
    some = np.flatnonzero(kinds != _NOTHING)
    name = kinds[some] == _NAME
    # Neighbouring names are one placeholder.
    goes_on = np.zeros(len(some), bool)
    goes_on[1:] = name[1:] & name[:-1] & (of_word[some[1:]] == of_word[some[:-1]])
    rows = {c: [] for c in ("id", "folded", "hash", "start", "size", "tokens", "slots")}
    for form in ("names", "numbers", "plain"):
        at = some[~goes_on] if form == "names" else some
        slot = kinds[at] != _WORD if form == "names" else (kinds[at] == _SLOT if form == "numbers" else np.zeros(len(at), bool))
        hashes = np.where(slot, templates[at], plain[at])
        numbers = np.append(0, np.cumsum(kinds[at] == _SLOT))
        slots_before = np.append(0, np.cumsum(slot))
        of = of_word[at]
        offsets = np.searchsorted(of, np.arange(len(words) + 1))
        sizes = np.diff(offsets)
        for size in range(1, WINDOW + 1) if wanted is None else sorted(wanted[form]):
            rolled = rolling_hashes(hashes, size)
            if not len(rolled):
                continue
            inside, place = text_starts(offsets, size, len(rolled))
            telling = 2 * (slots_before[size:] - slots_before[:-size]) <= size
            if wanted is not None:
                sieve, known = wanted[form][size]
                good = np.flatnonzero(inside & telling & sieve[rolled >> np.uint64(64 - _SIEVE_BITS)])
                good = good[np.isin(rolled[good], known)]
            else:
                whole = inside & ((sizes[of[: len(rolled)]] == size) | (size == WINDOW))
                # In plain form, what the form with numbers as placeholders leaves out.
                left_out = (2 * (numbers[size:] - numbers[:-size]) > size) | (size < SHORTEST)
                good = np.flatnonzero(whole & (left_out if form == "plain" else telling & (size >= SHORTEST)))
            for k in good.tolist():
                doc = int(of[k])
                ends = [*at[k + 1 : k + size].tolist(), int(at[k + size]) if k + size < offsets[doc + 1] else int(first[doc + 1])]
                values = [
                    " ".join(filter(None, (w.strip(_EDGES).lower() for w in words[doc][i - first[doc] : j - first[doc]])))
                    for i, j, s in zip(at[k : k + size].tolist(), ends, slot[k : k + size])
                    if s
                ]
                row = (ids[doc], form == "names", int(rolled[k].view(np.int64)), int(place[k]), size, int(sizes[doc]), values)
                for column, value in zip(rows.values(), row):
                    column.append(value)
    types = (pa.int64(), pa.bool_(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.string()))
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), types)], [*rows])


def template_windows(texts: DataFrame, wanted=None) -> DataFrame:
    """Windows of rows ``id, text`` in all forms, or those whose hashes the broadcast ``wanted`` holds."""

    def run(batches):
        forms = _Forms()
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                ids, texts = (c.to_pylist() for c in batch.slice(at, _TEXTS_AT_ONCE).columns)
                yield _windows(ids, texts, forms, wanted and wanted.value)

    return texts.select("id", "text").mapInArrow(run, _WINDOWS)


def _findings(docs: DataFrame, items: DataFrame, min_covered: float) -> DataFrame:
    """Items found in documents, for as many items as one broadcast may hold."""
    spark = docs.sparkSession
    index = template_windows(items).checkpoint()
    found: dict[tuple, list] = {}
    for row in index.select("folded", "size", "hash").distinct().toLocalIterator():
        found.setdefault((row["folded"], row["size"]), []).append(row["hash"])
    wanted: dict[str, dict] = {"names": {}, "numbers": {}, "plain": {}}
    for (folded, size), hashes in found.items():
        known = np.sort(np.array(hashes, np.int64).view(np.uint64))
        sieve = np.zeros(1 << _SIEVE_BITS, bool)
        sieve[known >> np.uint64(64 - _SIEVE_BITS)] = True
        for form in ["names"] if folded else ["numbers", "plain"]:
            wanted[form][size] = sieve, known
    hits = template_windows(docs, spark.sparkContext.broadcast(wanted)).alias("d")
    pairs = hits.join(F.broadcast(index.alias("i")), ["folded", "hash", "size"]).select(
        F.col("d.id").alias("id"),
        F.col("i.id").alias("item"),
        "folded",
        (F.col("d.start") - F.col("i.start")).alias("diagonal"),
        F.col("i.start").alias("start"),
        F.col("i.tokens").alias("tokens"),
        "size",
        F.arrays_zip(F.col("i.slots").alias("ours"), F.col("d.slots").alias("theirs")).alias("slots"),
    )
    runs = pairs.groupBy("id", "item", "folded", "diagonal").agg(
        F.first("tokens").alias("tokens"),
        F.first("size").alias("size"),
        F.sort_array(F.collect_set("start")).alias("starts"),
        F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"),
    )
    gaps = F.zip_with(
        F.slice("starts", 2, F.size("starts")), F.slice("starts", 1, F.size("starts") - 1), lambda b, a: b - a
    )
    covered = F.col("size") + F.aggregate(gaps, F.lit(0), lambda total, gap: total + F.least(gap, F.col("size")))
    one_to_one = (F.size(F.array_distinct("slots.ours")) == F.size("slots")) & (
        F.size(F.array_distinct("slots.theirs")) == F.size("slots")
    )
    return (
        runs.filter(one_to_one)
        .withColumn("covered", covered / F.col("tokens"))
        .filter(F.col("covered") >= min_covered)
        .groupBy("id", "item")
        .agg(
            F.max("covered").alias("covered"),
            F.min(F.exists("slots", lambda s: s["ours"] != s["theirs"])).alias("changed"),
        )
    )


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
    min_covered: float = MIN_COVERED,
) -> DataFrame:
    """``id_col, item_col, covered, changed``: the benchmark items found in each document.

    ``covered`` is the share of the item's tokens found in one stretch, and
    ``changed`` tells that numbers, names or units differ from the item's.  Null
    and empty texts hold and match nothing.  Items of fewer than five tokens, and
    stretches of numbers and names, are found with the same values only.  Rows that repeat give one finding per id.
    Both ids are whole numbers.  Benchmarks of any size are looked up in blocks.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(text_col).alias("text")).distinct()
    passes = max(1, math.ceil(items.count() / ITEMS_PER_PASS))
    found = None
    for k in range(passes):
        block = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k)
        part = _findings(texts, block, min_covered)
        found = part if found is None else found.unionByName(part)
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "covered", "changed")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents: ``doc_id, item_id, covered, changed``."""
    return find_benchmark_items(table(spark, root, "documents"), table(spark, root, "benchmark"))

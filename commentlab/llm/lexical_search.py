"""The best documents for every item of a query set, by BM25 in whole numbers.

Documents become sparse vectors of term scores and items vectors of term weights.
Both are put into trees whose nodes hold the maximum of each coordinate over all
members.  The product of an item node and a document node is then at least the
score of every item below the one for every document below the other.  If it is
less than the weakest ``k``-th best score of the node's items so far, none of these
pairs can enter a ranking and all are passed over at once; else the search goes on
with the children of both.  No ranking is approximate.

Each task searches the documents it holds, a few hundred at a time, and hands on
its best ``k`` for each item; these are merged in a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentlab.session import ensure_checkpoint_dir
from commentlab.sources.tables import table

BEST = 20
#: Item terms, repeats left out, that one pass over the documents looks up; more items take more passes.
TERMS_PER_PASS = 1 << 16
#: Cells of the score matrix a task fills at a time, which bounds its memory.
_CELLS = 1 << 22
_FAN_OUT = 16
_NO_ID = -(1 << 63)
_COUNTS = "id long, size long, terms binary, counts binary"

#: ASCII letters in lower case and digits; a blank for other ASCII characters; all else as it is.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of characters beyond ASCII, A-Z in lower case."""
    return (text or b"").translate(_TERM_BYTES).split()


def _count_terms(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """``id, size`` and the packed numbers and counts of known terms, of documents with any term."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches):
        number = shared.value.get
        for batch in batches:
            rows = []
            for key, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = terms(text)
                if words:
                    found = Counter(map(number, words))
                    found.pop(None, None)
                    rows.append((key, len(words), *(np.fromiter(x, np.int32, len(found)).tobytes() for x in (found.keys(), found.values()))))
            columns = zip(*rows) if rows else [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns, kinds)], ["id", "size", "terms", "counts"])

    return docs.mapInArrow(run, _COUNTS)


def _corpus_statistics(counted: DataFrame, n_terms: int) -> tuple[int, int, np.ndarray]:
    """Documents, terms in all of them, and documents that hold each known term."""

    def run(batches):
        holding = np.zeros(n_terms, np.int64)
        for batch in batches:
            for packed in batch.column("terms").to_pylist():
                holding[np.frombuffer(packed, np.int32)] += 1
        some = np.flatnonzero(holding)
        yield pa.record_batch({"term": some, "n": holding[some]})

    total = counted.agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("terms")).first()
    holding = np.zeros(n_terms, np.int64)
    by_term = counted.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    for row in by_term.collect():
        holding[row["term"]] = row["n"]
    return total["n"], total["terms"] or 0, holding


def _levels(rows: np.ndarray) -> list[np.ndarray]:
    """The rows, then the coordinate maxima of every ``_FAN_OUT`` nodes of the level below, up to one node."""
    levels = [rows]
    while len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), _FAN_OUT), axis=0))
    return levels


class _Rankings:
    """The best ``k`` scores of each item so far, and their documents."""

    def __init__(self, n_items: int, k: int):
        self.scores = np.zeros((n_items, k), np.int64)
        self.ids = np.full((n_items, k), np.iinfo(np.int64).max)

    def weakest(self, start: int, stop: int) -> int:
        """What a document must reach to matter to any of these items; a score of 0 never does."""
        return max(int(self.scores[start:stop, -1].min()), 1)

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= max(self.scores[item, -1], 1)
        if good.any():
            scores, ids = np.append(self.scores[item], scores[good]), np.append(self.ids[item], ids[good])
            best = np.lexsort((ids, -scores))[: self.scores.shape[1]]
            self.scores[item], self.ids[item] = scores[best], ids[best]


def _search(items: list[np.ndarray], docs: list[np.ndarray], ids: np.ndarray, best: _Rankings) -> None:
    """Compare two trees from their roots down; of two nodes on different levels, the upper one is opened."""
    todo = [(len(items) - 1, 0, len(docs) - 1, 0)]
    while todo:
        a, i, b, d = todo.pop()
        span = _FAN_OUT**a
        first, last = i * span, min((i + 1) * span, len(items[0]))
        if items[a][i] @ docs[b][d] < best.weakest(first, last):
            continue
        if a <= 1 and b <= 1:
            rows = slice(d * _FAN_OUT, (d + 1) * _FAN_OUT) if b else slice(d, d + 1)
            for item, scores in enumerate((items[0][first:last] @ docs[0][rows].T).astype(np.int64), first):
                best.add(item, scores, ids[rows])
        elif a >= b:
            todo += [(a - 1, c, b, d) for c in range(i * _FAN_OUT, min((i + 1) * _FAN_OUT, len(items[a - 1])))]
        else:
            todo += [(a, i, b - 1, c) for c in range(d * _FAN_OUT, min((d + 1) * _FAN_OUT, len(docs[b - 1])))]


def _best_of_tasks(counted: DataFrame, weights: np.ndarray, n: int, total: int, k: int) -> DataFrame:
    """``item, id, score``: each task's best documents for each item, as a row number of ``weights``."""
    # Alike items become neighbours, so nodes have low maxima.
    order = np.argsort(np.where(weights > 0, weights, np.iinfo(np.int64).max).argmin(1), kind="stable")
    # Whole numbers below 2^53 are exact as doubles, which multiply much faster.
    exact = np.float64 if int(weights.sum(1).max(initial=0)) * 1_000_000 < 1 << 53 else np.int64
    shared = counted.sparkSession.sparkContext.broadcast((order, weights[order].astype(exact)))
    at_once = max(_FAN_OUT, _CELLS // max(weights.shape[1], 1))

    def run(batches):
        order, rows = shared.value
        items, best = _levels(rows), _Rankings(len(rows), k)
        for batch in batches:
            for at in range(0, batch.num_rows, at_once):
                part = batch.slice(at, at_once)
                ids = part.column("id").fill_null(_NO_ID).to_numpy()
                sizes = part.column("size").to_numpy()
                found, counts = ([np.frombuffer(x, np.int32) for x in part.column(c).to_pylist()] for c in ("terms", "counts"))
                row = np.repeat(np.arange(len(ids)), [*map(len, found)])
                tf = np.concatenate(counts).astype(np.int64)
                length = 75 + 25 * sizes * n // total
                docs = np.zeros((len(ids), rows.shape[1]), exact)
                docs[row, np.concatenate(found)] = 1_000_000_000 * tf // (1000 * tf + 12 * length[row])
                near = np.argsort(docs.argmax(1), kind="stable")
                _search(items, _levels(docs[near]), ids[near], best)
        item, place = np.nonzero(best.scores)
        found = best.ids[item, place]
        yield pa.record_batch({"item": order[item], "id": pa.array(found, mask=found == _NO_ID), "score": best.scores[item, place]})

    return counted.mapInArrow(run, "item long, id long, score long")


def _rank_block(docs: DataFrame, keys: list, counts: list[Counter], k: int) -> DataFrame:
    known = {term: number for number, term in enumerate(sorted(set().union(*counts)))}
    counted = _count_terms(docs, known).checkpoint()
    n, total, holding = _corpus_statistics(counted, len(known))
    weight = [math.floor(1000 * math.log((2 * n + 2) / (2 * h + 1))) for h in holding.tolist()]
    weights = np.zeros((len(keys), len(known)), np.int64)
    for row, count in zip(weights, counts):
        for term, times in count.items():
            row[known[term]] = times * weight[known[term]]
    numbered = docs.sparkSession.createDataFrame(list(enumerate(keys)), "item long, item_id long")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    best = _best_of_tasks(counted, weights, n, max(total, 1), k).withColumn("rank", place).filter(F.col("rank") <= k)
    return best.join(F.broadcast(numbered), "item").select("item_id", "rank", F.col("id").alias("doc_id"), "score")


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = BEST, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` highest-scoring documents of each item.

    Only scores above 0 count; equal ones go by rising id, null ids first.  Document
    rows that repeat are documents of their own.  Item rows that repeat count once,
    and an item with several texts has a ranking for each.  Null and empty texts
    have no terms, so they find nothing and are never found.  Both ids are whole
    numbers.  The items are a query set: they are read in blocks of bounded size,
    and each block is compared with all documents.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    asked = items.select(F.col(item_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")).distinct()
    found, keys, counts, size = [], [], [], 0
    for row in asked.orderBy("id", "text").toLocalIterator():
        count = Counter(terms(row["text"]))
        if counts and size + len(count) > TERMS_PER_PASS:
            found.append(_rank_block(texts, keys, counts, k))
            keys, counts, size = [], [], 0
        if count:
            keys.append(row["id"])
            counts.append(count)
            size += len(count)
    if counts:
        found.append(_rank_block(texts, keys, counts, k))
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in found:
        result = result.unionByName(part)
    return result


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The documents closest to each benchmark item by their words: ``item_id, rank, doc_id, score``."""
    return rank_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))

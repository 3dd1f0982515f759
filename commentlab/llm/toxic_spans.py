"""Toxic passages of documents and how likely each document is toxic.

A linear-chain conditional random field tags every word as clean or toxic.  It
learns from texts whose words are labelled; where only whole documents are, words
that stand out in the toxic ones are labelled in those.  The forward-backward
algorithm gives each word's probability.  From these follow the offending
passages, and for the document the probability that any word is toxic, the
highest one and their sum.  A logistic model turns the three into a score; it
learns from labelled documents that the tagger has not seen.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.session import ensure_checkpoint_dir
from commentlab.sources.tables import table

#: Labelled documents used for learning, at most, and the tasks that share them.
SAMPLE_ROWS = 10_000
SAMPLE_TASKS = 16
#: Of every so many labelled documents, one is kept from the tagger for the logistic model.
SET_ASIDE = 4
#: Toxic documents that must hold a word before it can stand out, and words that can.
LEAST_ROWS = 5
MOST_WORDS = 1 << 15
#: A word stands out if toxic documents hold it with odds this much higher than others, and if the
#: likelihood ratio statistic says that this is no chance, however many words there are.
STANDS_OUT = 10.0
NO_CHANCE = 20.0
_STEPS = 40
_PENALTY = 0.1
_TEXTS_AT_ONCE = 256
_EDGES = " \t\n!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»„“”‘’…–—¿¡"
_SIGNS = ("any_toxic", "most_toxic", "toxic_words")
_SPANS = "array<struct<start:int,end:int,probability:double>>"


class Tagger(NamedTuple):
    """Words with a weight of their own, the weights with that of all other words last, and
    the weights of a toxic first word and of the steps into, out of and within toxic passages."""

    words: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray


class _Numbers(dict):
    """Word as it is written to its number, worked out once for each."""

    def __init__(self, known: dict[str, int]):
        self.known = known

    def __missing__(self, word: str) -> int:
        if len(self) > 1 << 18:
            self.clear()
        self[word] = number = self.known.get(plain(word), len(self.known))
        return number


def plain(word: str) -> str:
    """A word in lower case without the punctuation around it."""
    return word.strip(_EDGES).lower()


def _by_word(texts: DataFrame, count) -> DataFrame:
    """``word, yes, no``: the sums of two counts that ``count`` takes of each batch."""

    def run(batches):
        for batch in batches:
            yes, no = count(batch)
            words = list({**yes, **no})
            yield pa.record_batch(
                {"word": pa.array(words, pa.string()), "yes": pa.array([yes[w] for w in words], pa.int64()), "no": pa.array([no[w] for w in words], pa.int64())}
            )

    return texts.mapInArrow(run, "word string, yes long, no long").groupBy("word").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))


def telling_words(labelled: DataFrame) -> set[str]:
    """Words of rows ``text, toxic`` that toxic documents hold far more often than others."""

    def count(batch):
        held = Counter(), Counter()
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            held[0 if toxic else 1].update(set(map(plain, (text or "").split())) - {""})
        return held

    total = labelled.agg(F.sum("toxic").alias("yes"), F.sum(1 - F.col("toxic")).alias("no")).first()
    odds = lambda name: (F.col(name) + 0.5) / (F.lit(total[name] or 0) - F.col(name) + 0.5)
    share = (total["yes"] or 0) / max((total["yes"] or 0) + (total["no"] or 0), 1)
    held = F.col("yes") + F.col("no")
    surprise = lambda n, p: F.when(n > 0, n * F.log(n / (held * p))).otherwise(0.0)
    surely = 2 * (surprise(F.col("yes"), share) + surprise(F.col("no"), 1 - share))
    found = (
        _by_word(labelled.select("text", "toxic"), count)
        .filter((F.col("yes") >= LEAST_ROWS) & (odds("yes") > STANDS_OUT * odds("no")) & (surely > NO_CHANCE))
        .orderBy(surely.desc(), "word")
        .limit(MOST_WORDS)
    )
    return {row["word"] for row in found.collect()}


def label_words(labelled: DataFrame, telling: set[str]) -> DataFrame:
    """``text, tags`` for rows ``text, toxic``: a byte for each word, 1 for telling words of toxic documents."""
    shared = labelled.sparkSession.sparkContext.broadcast(telling)

    def run(batches):
        for batch in batches:
            texts, toxic = (batch.column(c).to_pylist() for c in ("text", "toxic"))
            tags = [bytes(bool(bad) and plain(w) in shared.value for w in (text or "").split()) for text, bad in zip(texts, toxic)]
            yield pa.record_batch({"text": batch.column("text"), "tags": pa.array(tags, pa.binary())})

    return labelled.select("text", "toxic").mapInArrow(run, "text string, tags binary")


def _chain(weights: np.ndarray, first: np.ndarray, steps: np.ndarray):
    """Forward-backward over many texts laid end to end.

    Returns each word's probability of being toxic, its part of the text's log
    normaliser, and what is needed for probabilities of pairs.  A first word's
    matrix forgets what came before.  The words are cut into about as many pieces
    as a piece has words; all pieces advance together, once to find the product
    of their matrices and once from their true start.
    """
    n = len(weights)
    length = math.isqrt(n) + 1
    pieces = -(-n // length)
    begin, enter, leave, stay = np.exp(steps)
    x = np.exp(np.clip(weights, -30, 30))
    m = np.empty((4, pieces * length))
    m[:, n:] = [[1.0], [0.0], [0.0], [1.0]]
    m[0, :n] = 1.0
    m[1, :n] = np.where(first, begin, enter) * x
    m[2, :n] = np.where(first, 1.0, leave)
    m[3, :n] = np.where(first, begin, stay) * x
    m = np.ascontiguousarray(m.reshape(4, pieces, length).transpose(2, 0, 1))
    p = np.tile([[1.0], [0.0], [0.0], [1.0]], pieces)
    for a, b, c, d in m:
        p = np.stack([p[0] * a + p[1] * c, p[0] * b + p[1] * d, p[2] * a + p[3] * c, p[2] * b + p[3] * d])
        p /= p.sum(0)
    starts, ends = np.empty((2, pieces)), np.empty((2, pieces))
    clean, toxic = 1.0, 0.0
    for k, (a, b, c, d) in enumerate(p.T.tolist()):
        starts[:, k] = clean, toxic
        clean, toxic = clean * a + toxic * c, clean * b + toxic * d
        clean, toxic = clean / (clean + toxic), toxic / (clean + toxic)
    clean, toxic = 0.5, 0.5
    for k, (a, b, c, d) in reversed([*enumerate(p.T.tolist())]):
        ends[:, k] = clean, toxic
        clean, toxic = a * clean + b * toxic, c * clean + d * toxic
        clean, toxic = clean / (clean + toxic), toxic / (clean + toxic)
    forward, backward, scale = np.empty((length, 2, pieces)), np.empty((length, 2, pieces)), np.empty((length, pieces))
    before = np.empty_like(forward)
    for k, (a, b, c, d) in enumerate(m):
        before[k] = starts
        starts = np.stack([starts[0] * a + starts[1] * c, starts[0] * b + starts[1] * d])
        scale[k] = starts.sum(0)
        starts /= scale[k]
        forward[k] = starts
    for k in range(length - 1, -1, -1):
        backward[k] = ends
        a, b, c, d = m[k]
        ends = np.stack([a * ends[0] + b * ends[1], c * ends[0] + d * ends[1]])
        ends /= ends.sum(0)
    both = forward * backward
    in_order = lambda values: values.T.ravel()[:n]
    return in_order(both[:, 1] / both.sum(1)), in_order(np.log(scale)), (before, m, backward, in_order)


def _loss(numbers: np.ndarray, tags: np.ndarray, first: np.ndarray, model: np.ndarray) -> np.ndarray:
    """Minus the log likelihood of the tags, then its gradient."""
    weights, steps = model[:-4], model[-4:]
    toxic, scale, (before, m, backward, in_order) = _chain(weights[numbers], first, steps)
    pairs = before[:, [0, 0, 1, 1]] * m * backward[:, [0, 1, 0, 1]]
    pairs /= pairs.sum(1, keepdims=True)
    inner = ~first
    last = np.append(0, tags[:-1])
    kinds = (first & (tags == 1), inner & (last == 0) & (tags == 1), inner & (last == 1) & (tags == 0), inner & (last == 1) & (tags == 1))
    seen = np.array([k.sum() for k in kinds], float)
    expected = [toxic[first].sum(), *(in_order(pairs[:, k])[inner].sum() for k in (1, 2, 3))]
    loss = scale.sum() - weights[numbers] @ tags - steps @ seen
    return np.concatenate([[loss], np.bincount(numbers, toxic - tags, len(weights)), expected - seen])


def _minimize(value, x: np.ndarray, steps: int) -> np.ndarray:
    """Limited-memory BFGS with a backtracking line search; ``value`` gives the loss and its gradient."""
    loss, slope = value(x)
    moves: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        way, shares = slope.copy(), []
        for s, y in reversed(moves):
            shares.append(s @ way / (s @ y))
            way -= shares[-1] * y
        way *= (moves[-1][0] @ moves[-1][1]) / (moves[-1][1] @ moves[-1][1]) if moves else 1 / max(np.abs(slope).sum(), 1.0)
        for (s, y), share in zip(moves, reversed(shares)):
            way += s * (share - y @ way / (s @ y))
        size = 1.0
        while True:
            new = x - size * way
            new_loss, new_slope = value(new)
            if new_loss <= loss - 1e-4 * size * (slope @ way) or size < 1e-3:
                break
            size /= 4
        gain, move, turn = loss - new_loss, new - x, new_slope - slope
        if gain <= 0:
            break
        x, loss, slope = new, new_loss, new_slope
        if move @ turn > 0:
            moves = [*moves[-7:], (move, turn)]
        if gain < 1e-5 * abs(loss):
            break
    return x


def fit_tagger(tagged: DataFrame, steps: int = _STEPS) -> Tagger:
    """Learn from rows ``text, tags`` with one byte, 0 or 1, for each word between blanks.

    Words that are tagged often enough have weights of their own, all others share
    one.  Every step is one pass of sums over the rows.
    """
    spark = tagged.sparkSession
    ensure_checkpoint_dir(spark)

    def count(batch):
        rows = zip(batch.column("text").to_pylist(), batch.column("tags").to_pylist())
        return Counter(plain(w) for text, tags in rows for w, t in zip((text or "").split(), tags) if t), Counter()

    often = _by_word(tagged, count).filter(F.col("yes") >= LEAST_ROWS).orderBy(F.desc("yes"), "word").limit(MOST_WORDS)
    words = {row["word"]: k for k, row in enumerate(often.collect())}
    shared = spark.sparkContext.broadcast(words)

    def number(batches):
        numbers = _Numbers(shared.value)
        for batch in batches:
            found = [np.fromiter(map(numbers.__getitem__, (t or "").split()), np.int32).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"numbers": pa.array(found, pa.binary()), "tags": batch.column("tags")})

    rows = tagged.select("text", "tags").mapInArrow(number, "numbers binary, tags binary").filter("length(tags) > 0").checkpoint()

    def value(model: np.ndarray):
        def run(batches):
            total = np.zeros(len(model) + 1)
            for batch in batches:
                for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                    numbers, tags = (c.to_pylist() for c in batch.slice(at, _TEXTS_AT_ONCE).columns)
                    first = np.zeros(sum(map(len, tags)), bool)
                    first[np.cumsum([0, *map(len, tags[:-1])])] = True
                    total += _loss(np.frombuffer(b"".join(numbers), np.int32), np.frombuffer(b"".join(tags), np.int8), first, model)
            yield pa.record_batch({"total": pa.array([total.tobytes()])})

        total = sum((np.frombuffer(r["total"]) for r in rows.mapInArrow(run, "total binary").collect()), np.zeros(len(model) + 1))
        return total[0] + _PENALTY / 2 * (model @ model), total[1:] + _PENALTY * model

    model = _minimize(value, np.zeros(len(words) + 5), steps)
    return Tagger(words, model[:-4], model[-4:])


def _passages(text: str, toxic: np.ndarray) -> list[dict]:
    """Runs of words that are more likely toxic than not, with their place in the text."""
    bad = np.flatnonzero(toxic >= 0.5)
    if not len(bad):
        return []
    places = [m.span() for m in re.finditer(r"\S+", text)]
    runs = np.split(bad, np.flatnonzero(np.diff(bad) > 1) + 1)
    return [{"start": places[r[0]][0], "end": places[r[-1]][1], "probability": float(toxic[r].max())} for r in runs]


def tag_documents(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Rows ``id, text`` as ``id, any_toxic, most_toxic, toxic_words, spans``.

    ``spans`` holds the offending passages with the offsets of their first character
    and of the one after their last.  A text without words has zeros and no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    names = [*_SIGNS, "spans"]
    passage = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])

    def run(batches):
        known, weights, steps = shared.value
        numbers = _Numbers(known)
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                texts = part.column("text").to_pylist()
                words = [(t or "").split() for t in texts]
                offsets = np.cumsum([0, *map(len, words)])
                signs, spans = np.zeros((3, len(texts))), [[] for _ in texts]
                some = np.flatnonzero(np.diff(offsets))
                if len(some):
                    first = np.zeros(offsets[-1], bool)
                    first[offsets[some]] = True
                    found = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int32, offsets[-1])
                    toxic, scale, _ = _chain(weights[found], first, steps)
                    # A text of clean words only has weight 1 before it is divided by the normaliser.
                    signs[0, some] = -np.expm1(-np.add.reduceat(scale, offsets[some]))
                    signs[1, some] = np.maximum.reduceat(toxic, offsets[some])
                    signs[2, some] = np.log1p(np.add.reduceat(toxic, offsets[some]))
                    for k in np.flatnonzero(signs[1] >= 0.5).tolist():
                        spans[k] = _passages(texts[k], toxic[offsets[k] : offsets[k + 1]])
                yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, signs), pa.array(spans, pa.list_(passage))], ["id", *names])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(run, f"id {kind}, {', '.join(f'{s} double' for s in _SIGNS)}, spans {_SPANS}")


def score_toxicity(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score, spans`` of every document: how likely it is toxic, and its toxic passages.

    ``labelled`` has ``id_col`` and the 0/1 column ``toxic``.  Up to ``SAMPLE_ROWS`` of
    its rows, by hash of the id, are learnt from; those with a null are left out,
    and of rows that repeat an id a toxic one counts.  Null and empty texts are
    scored like other texts without toxic words.  Without labelled documents
    nothing is known to be toxic, and every score is 0.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labels = labelled.select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic")).dropna()
    sample = labels.groupBy("id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS)
    known = texts.join(F.broadcast(sample), "id").repartition(SAMPLE_TASKS, "id").checkpoint()
    aside = F.pmod(F.xxhash64("id", F.lit("aside")), F.lit(SET_ASIDE)) == 0
    learnt = known.filter(~aside)
    tagger = fit_tagger(label_words(learnt, telling_words(learnt)))
    signs = VectorAssembler(inputCols=[*_SIGNS], outputCol="features")
    # Rows of the sample may repeat an id, so labels are joined by it once more.
    judged = tag_documents(known.filter(aside), tagger).join(F.broadcast(sample), "id").checkpoint()
    if judged.isEmpty():
        score = F.lit(0.0)
    else:
        model = LogisticRegression(labelCol="toxic", regParam=1e-5, standardization=False).fit(signs.transform(judged))
        odds = F.lit(float(model.intercept))
        for name, weight in zip(_SIGNS, model.coefficients.toArray().tolist()):
            odds = odds + F.col(name) * weight
        score = 1 / (1 + F.exp(-odds))
    return tag_documents(texts, tagger).select(F.col("id").alias(id_col), score.alias("score"), "spans")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learnt from four fifths of the labelled ones:
    ``doc_id, held_out, score, predicted, spans``."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(F.lit(0))
    scored = score_toxicity(table(spark, root, "documents"), table(spark, root, "labels").filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")

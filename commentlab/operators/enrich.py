"""Spelling correction and lexicon sentiment as joins over distinct words.

Spelling: every distinct word is corrected once, however often it occurs.
Words are matched to dictionary words through shared deletion variants (up
to two characters deleted on each side), an equi-join, so no word is ever
compared with the whole dictionary.  Two edits of the kinds counted here
(delete, swap of neighbours, replace by a letter, insert a letter) never
need more than two deletions on either side, so the join finds every
candidate; an exact check then keeps the true one- and two-edit pairs.

Sentiment: tokens are looked up in the lexicon by a join, and the words right
before each hit come from a window over the comment's own positions.
"""

from __future__ import annotations

import string

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commentlab.session import ensure_checkpoint_dir


# The letters an insertion or a replacement may introduce.
LETTERS = string.ascii_lowercase
# A lookup table (dictionary, lexicon, variants of the dictionary) is
# broadcast only when its counted size is at most this many rows.
LOOKUP_BROADCAST_ROWS = 2_000_000


def _checked_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` only after counting it below the lookup limit."""
    return F.broadcast(df) if df.count() <= LOOKUP_BROADCAST_ROWS else df


def one_edit(a: str, b: str) -> bool:
    """Whether ``b`` is ``a`` after one delete, neighbour swap, letter replace or letter insert."""
    la, lb = len(a), len(b)
    if lb == la - 1:
        return any(a[:i] + a[i + 1 :] == b for i in range(la))
    if lb == la + 1:
        i = 0
        while i < la and a[i] == b[i]:
            i += 1
        return b[i] in LETTERS and b[:i] + b[i + 1 :] == a
    if la != lb:
        return False
    diff = [i for i in range(la) if a[i] != b[i]]
    if len(diff) == 1:
        return b[diff[0]] in LETTERS
    if len(diff) == 2:
        i, j = diff
        return j == i + 1 and a[i] == b[j] and a[j] == b[i]
    if not diff:
        # Replacing a letter by itself, or swapping two equal neighbours.
        return any(c in LETTERS for c in a) or any(a[i] == a[i + 1] for i in range(la - 1))
    return False


def edits1(word: str) -> set[str]:
    """Every string one edit away from ``word``."""
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    deletes = [l + r[1:] for l, r in splits if r]
    swaps = [l + r[1] + r[0] + r[2:] for l, r in splits if len(r) > 1]
    replaces = [l + c + r[1:] for l, r in splits if r for c in LETTERS]
    inserts = [l + c + r for l, r in splits for c in LETTERS]
    return set(deletes + swaps + replaces + inserts)


def edit_class(token: str, word: str) -> int | None:
    """1 or 2 when ``word`` is that many edits from ``token``, else None."""
    if one_edit(token, word):
        return 1
    if abs(len(token) - len(word)) > 2:
        return None
    if any(one_edit(u, word) for u in edits1(token)):
        return 2
    return None


def _edit_classes(tokens: pd.Series, words: pd.Series) -> pd.Series:
    return pd.Series([edit_class(t, w) for t, w in zip(tokens, words)], dtype="Int32")


# Marked nondeterministic only so that the optimiser keeps it where it is
# written: a filter on its result would otherwise be copied below the
# shuffle and run the Python check twice.
_edit_class_udf = F.pandas_udf(_edit_classes, T.IntegerType()).asNondeterministic()


def deletion_variants(word: Column, max_deletes: int = 2) -> Column:
    """The distinct strings left after deleting 0 to ``max_deletes`` code points."""
    n = F.length(word)

    def drop_one(s: Column) -> Column:
        m = F.length(s)
        return F.when(
            m > 0,
            F.transform(
                F.sequence(F.lit(1), F.greatest(m, F.lit(1))),
                lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, m)),
            ),
        ).otherwise(F.array().cast("array<string>"))

    level = F.array(word)
    out = level
    for _ in range(max_deletes):
        level = F.array_distinct(F.flatten(F.transform(level, drop_one)))
        out = F.concat(out, level)
    return F.when(n.isNull(), F.array().cast("array<string>")).otherwise(F.array_distinct(out))


def _work_partitions(spark) -> int:
    """Tasks for a CPU-heavy Python step: at least one per core of the cluster."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _best_candidates(tokens: DataFrame, dict_rows: DataFrame, deletes: int) -> DataFrame:
    """``(token, correction, edits)`` for tokens with a dictionary word at most
    ``deletes`` edits away: the most frequent such word, ties by word."""
    spark = tokens.sparkSession
    token_vars = tokens.select("token", F.explode(deletion_variants(F.col("token"), deletes)).alias("variant"))
    dict_vars = _checked_broadcast(
        dict_rows.select("word", "freq", F.explode(deletion_variants(F.col("word"), deletes)).alias("variant"))
    )
    pairs = (
        token_vars.join(dict_vars, "variant")
        .select("token", "word", "freq")
        .distinct()
        # Necessary for two edits: lengths within two, Levenshtein distance
        # within four (a swap costs two).  Cheap JVM checks before Python.
        .filter(F.abs(F.length("token") - F.length("word")) <= deletes)
        .filter(F.levenshtein("token", "word", 2 * deletes) >= 0)
    )
    # The exact check runs in Python and its cost grows with the pairs, not
    # with the bytes shuffled before the join: spread the pairs over a fixed
    # number of tasks (by token and word, so no earlier partitioning by token
    # makes this step a no-op that adaptive execution could shrink).
    checked = (
        pairs.repartition(_work_partitions(spark), "token", "word")
        .withColumn("edits", _edit_class_udf("token", "word"))
        .filter(F.col("edits").isNotNull() & (F.col("edits") <= deletes))
    )
    best = checked.groupBy("token").agg(
        F.min(F.struct(F.col("edits"), (-F.col("freq")).alias("nf"), F.col("word"))).alias("_b")
    )
    return best.select("token", F.col("_b.word").alias("correction"), F.col("_b.edits").alias("edits"))


def spell_correct(words: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(token, correction, edits)`` for every distinct ``token`` of ``words``.

    ``dictionary`` is ``(word, freq)``.  A dictionary word keeps itself with
    0 edits; otherwise the most frequent dictionary word one edit away wins,
    else two edits away, ties by word; with none the token stays and edits
    is null.  One-edit candidates come from single deletions; only tokens
    without one go on to the wider two-deletion join.
    """
    ensure_checkpoint_dir(words.sparkSession)
    tokens = words.select("token").where(F.col("token").isNotNull()).distinct().checkpoint(eager=True)
    dict_rows = dictionary.select("word", "freq")
    max_len = dict_rows.agg(F.max(F.length("word"))).first()[0] or 0
    lookup = _checked_broadcast(dict_rows)
    known = tokens.join(lookup, tokens["token"] == lookup["word"], "left_semi")
    unknown = tokens.join(lookup, tokens["token"] == lookup["word"], "left_anti")
    # A word within two edits differs in length by at most two, so longer
    # tokens have no candidate and need no variants.
    reachable = unknown.filter(F.length("token") <= max_len + 2)
    one = _best_candidates(reachable, dict_rows, 1).checkpoint(eager=True)
    rest = reachable.join(one.select("token"), "token", "left_anti")
    two = _best_candidates(rest, dict_rows, 2)
    corrected = one.unionByName(two)
    unchanged = unknown.join(corrected.select("token"), "token", "left_anti").select(
        "token", F.col("token").alias("correction"), F.lit(None).cast("int").alias("edits")
    )
    exact = known.select("token", F.col("token").alias("correction"), F.lit(0).alias("edits"))
    return exact.unionByName(corrected).unionByName(unchanged)


def lexicon_entries(lexicon: DataFrame) -> DataFrame:
    """``(word, polarity, intensity, negation)``: mean word polarity, mean
    intensifier intensity and a negation flag per distinct lexicon word."""
    return lexicon.groupBy("word").agg(
        F.avg(F.when(F.col("kind") == "word", F.col("polarity"))).alias("polarity"),
        F.avg(F.when(F.col("kind") == "intensifier", F.col("intensity"))).alias("intensity"),
        F.max(F.col("kind") == "negation").alias("negation"),
    )


def sentiment_polarity(tokens: DataFrame, lexicon: DataFrame, key=("split", "id"), tokens_col: str = "tokens") -> DataFrame:
    """``(*key, polarity, hits)`` of each row's token list.

    A hit is a token with a word polarity.  Its value is that polarity times
    the intensity of an intensifier right before it, clipped to [-1, 1], and
    multiplied by -0.5 when a negation comes right before the word or before
    that intensifier.  ``polarity`` is the mean value over hits, 0 with none.
    """
    key = list(key)
    entries = _checked_broadcast(lexicon_entries(lexicon))
    positions = tokens.select(*key, F.posexplode(tokens_col).alias("pos", "token"))
    looked = positions.join(entries, positions["token"] == entries["word"], "left")
    w = Window.partitionBy(*key).orderBy("pos")
    is_neg = F.coalesce(F.col("negation"), F.lit(False))
    flagged = looked.select(
        *key,
        "pos",
        "polarity",
        F.lag("intensity", 1).over(w).alias("prev_int"),
        F.lag(is_neg, 1).over(w).alias("prev_neg"),
        F.lag(is_neg, 2).over(w).alias("prev2_neg"),
    )
    hits = flagged.filter(F.col("polarity").isNotNull())
    scaled = F.greatest(
        F.lit(-1.0), F.least(F.lit(1.0), F.col("polarity") * F.coalesce(F.col("prev_int"), F.lit(1.0)))
    )
    negated = F.coalesce(F.col("prev_neg"), F.lit(False)) | (
        F.col("prev_int").isNotNull() & F.coalesce(F.col("prev2_neg"), F.lit(False))
    )
    values = hits.select(*key, F.when(negated, -0.5 * scaled).otherwise(scaled).alias("v"))
    per_row = values.groupBy(*key).agg(F.avg("v").alias("_p"), F.count(F.lit(1)).cast("int").alias("_h"))
    return (
        tokens.select(*key)
        .join(per_row, key, "left")
        .select(
            *key,
            F.coalesce(F.col("_p"), F.lit(0.0)).alias("polarity"),
            F.coalesce(F.col("_h"), F.lit(0)).alias("hits"),
        )
    )


def apply_corrections(tokens: DataFrame, corrections: DataFrame, key=("split", "id"), tokens_col: str = "tokens") -> DataFrame:
    """Replace each token by its correction, keeping order: ``(*key, tokens)``.

    Only corrections that change a word are joined.  Dictionary words, which
    include the most frequent tokens, keep their text without taking part in
    the join, so a word making up a large share of all tokens never becomes
    a hot join key; the changed words are broadcast when their count allows.
    """
    key = list(key)
    changed = corrections.select("token", "correction").filter(F.col("token") != F.col("correction"))
    positions = tokens.select(*key, F.posexplode_outer(tokens_col).alias("pos", "token"))
    fixed = positions.join(_checked_broadcast(changed), "token", "left").select(
        *key, "pos", F.coalesce(F.col("correction"), F.col("token")).alias("token")
    )
    grouped = fixed.groupBy(*key).agg(
        F.sort_array(F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", "token")))).alias("_p")
    )
    return grouped.select(*key, F.transform("_p", lambda p: p["token"]).alias(tokens_col))

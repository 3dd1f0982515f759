"""Preference pairs as one prompt and two masked completions.

A chosen and a rejected conversation share their first turns.  These are
rendered once, as the prompt; what follows in each conversation is its
completion, in which only the assistant's words are to be learned.  The result
has a row per rendered turn, so a conversation of any length is spread over
tasks; a reader joins the rows of a part in order of ``turn``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlab.session import ensure_checkpoint_dir

#: Pairs whose split points, 16 bytes each, travel to every task; more are joined by shuffle.
BROADCAST_PAIRS = 5_000_000
OPENING, CLOSING = "<|{}|>\n", "<|end|>\n"


def _splits(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per pair, the first turn whose rows differ between the sides; null if none does.

    Rows are compared by hash, added for one side and subtracted for the other,
    so neither texts nor all turns of a conversation have to meet in one task.
    """
    said = lambda side, sign: side.select(
        "pair_id", "turn", F.lit(sign).alias("n"), (sign * F.xxhash64("role", "text").cast("decimal(38,0)")).alias("said")
    )
    return (
        said(chosen, 1)
        .union(said(rejected, -1))
        .groupBy("pair_id", "turn")
        .agg(F.sum("n").alias("n"), F.sum("said").alias("said"))
        .groupBy("pair_id")
        .agg(F.min(F.when((F.col("n") != 0) | (F.col("said") != 0), F.col("turn"))).alias("split"))
    )


def _opening(role: Column) -> Column:
    before, after = OPENING.split("{}")
    return F.concat(F.lit(before), role, F.lit(after))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """``pair_id, part, turn, role, rendered, learn_from, learn_to`` for two tables
    ``pair_id, turn, role, text``.

    ``part`` is ``prompt``, ``chosen`` or ``rejected``.  The prompt ends before the
    first turn that differs in role or text, or that only one side has; a turn
    number missing on both sides is no difference.  Characters ``learn_from`` to
    ``learn_to`` of ``rendered`` count for the loss: the text and end mark of
    assistant turns in completions, else none (0, 0).  Null roles and texts are
    empty; rows without pair or turn are left out.  Several rows of one turn are
    compared together and rendered one by one.  Pairs without a difference are
    all prompt and have no completions.
    """

    def clean(side: DataFrame) -> DataFrame:
        filled = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
        return side.filter("pair_id is not null and turn is not null").select("pair_id", "turn", *filled)

    ensure_checkpoint_dir(chosen.sparkSession)
    chosen, rejected = clean(chosen), clean(rejected)
    splits = _splits(chosen, rejected).checkpoint()
    if splits.count() <= BROADCAST_PAIRS:
        splits = F.broadcast(splits)
    shared = F.col("split").isNull() | (F.col("turn") < F.col("split"))
    rows = (
        chosen.join(splits, "pair_id")
        .withColumn("part", F.when(shared, "prompt").otherwise("chosen"))
        .unionByName(rejected.join(splits, "pair_id").filter(~shared).withColumn("part", F.lit("rejected")))
    )
    rendered = F.concat(_opening(F.col("role")), "text", F.lit(CLOSING))
    learned = (F.col("part") != "prompt") & (F.col("role") == "assistant")
    return rows.select(
        "pair_id",
        "part",
        "turn",
        "role",
        rendered.alias("rendered"),
        F.when(learned, F.length(_opening(F.col("role")))).otherwise(0).alias("learn_from"),
        F.when(learned, F.length(rendered)).otherwise(0).alias("learn_to"),
    )

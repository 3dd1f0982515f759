"""Preference pairs against a plain loop over turns."""

from __future__ import annotations

import random
from collections import defaultdict

from commentlab.llm.preference_format import format_preferences


def plain(chosen, rejected):
    out = []
    for pair in chosen.keys() | rejected.keys():
        a, b = chosen.get(pair, {}), rejected.get(pair, {})
        prompt = True
        for turn in sorted(a.keys() | b.keys()):
            prompt = prompt and a.get(turn) == b.get(turn)
            for part, side in [("prompt", a)] if prompt else [("chosen", a), ("rejected", b)]:
                if turn in side:
                    role, text = side[turn]
                    opening = f"<|{role}|>\n"
                    whole = opening + text + "<|end|>\n"
                    learn = part != "prompt" and role == "assistant"
                    out.append((pair, part, turn, role, whole, len(opening) if learn else 0, len(whole) if learn else 0))
    return sorted(out)


def test_matches_a_plain_loop(spark):
    rng = random.Random(1)
    sides = defaultdict(dict), defaultdict(dict)
    # Made-up turns; pairs differ late, early, in length, or not at all.
    for pair in range(60):
        for turn in range(rng.randrange(1, 7)):
            said = (rng.choice(["user", "assistant", "system"]), rng.choice(["hi", "", "é 🙂", "yes"]))
            for side in sides:
                if rng.random() < 0.95:
                    side[pair][turn] = said if rng.random() < 0.85 else ("assistant", "no")
    table = lambda side: spark.createDataFrame(
        [(p, t, r, x, 1) for p, turns in side.items() for t, (r, x) in turns.items()],
        "pair_id long, turn long, role string, text string, part int",
    )
    a, b = map(table, sides)
    got = format_preferences(a, b).collect()
    assert sorted(map(tuple, got)) == plain(*sides)


def test_nulls_and_empty_tables(spark):
    schema = "pair_id long, turn long, role string, text string"
    rows = spark.createDataFrame([(1, 0, None, None), (None, 0, "user", "x"), (1, None, "user", "x")], schema)
    (row,) = format_preferences(rows, rows).collect()
    assert (row.part, row.rendered) == ("prompt", "<||>\n<|end|>\n")
    nothing = spark.createDataFrame([], schema)
    assert format_preferences(nothing, nothing).collect() == []
    assert [r.part for r in format_preferences(rows, nothing).collect()] == ["chosen"]

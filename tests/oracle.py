"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
import unicodedata

import duckdb
from duckdb.sqltypes import VARCHAR

TABLES = (
    "train_comments",
    "test_comments",
    "model_scores",
    "run_log",
    "vector_lines",
    "spelling_counts",
    "polarity_lexicon",
)


def _nfkd_strip_marks(s: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFKD", s) if unicodedata.category(c) != "Mn")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    # NFKD then combining marks dropped, which DuckDB lacks as a built-in.
    con.create_function("nfkd_strip_marks", _nfkd_strip_marks, [VARCHAR], VARCHAR)
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), places)
    return v


def rows_of_spark(df, places=6):
    return sorted((_norm(tuple(r), places) for r in df.collect()), key=repr)


def rows_of_sql(con, sql, places=6):
    return sorted((_norm(tuple(r), places) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql, places=6):
    got = rows_of_spark(df, places)
    want = rows_of_sql(con, sql, places)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} rows differ, e.g. {diff[:3]}"

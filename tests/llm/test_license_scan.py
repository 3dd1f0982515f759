"""Licence notices by cosine, and inheritance along paths."""

from __future__ import annotations

import math
import re
import textwrap
from collections import Counter

from commentlab.llm.license_scan import HEADERS, NOTICES, SIMILARITY, licence_texts, scan_licenses


def cosine_match(text):
    """The notice that shares most with any line, of those near enough by plain TF-IDF cosine."""
    terms = lambda t: Counter(re.findall(r"[^\W_]+(?:\.[0-9]+)*", t.lower()))
    df = Counter(t for _, n in NOTICES for t in terms(n))
    vector = lambda t: {k: c * (math.log((1 + len(NOTICES)) / (1 + df[k])) + 1) for k, c in terms(t).items()}
    norm = lambda v: math.sqrt(sum(x * x for x in v.values())) or 1
    found = []
    for line in (text or "").split("\n"):
        v = vector(line)
        for name, notice in NOTICES:
            w = vector(notice)
            c = sum(x * w.get(k, 0) for k, x in v.items()) / norm(v) / norm(w)
            if c >= SIMILARITY:
                found.append((-round(c * (terms(line) & terms(notice)).total(), 6), name))
    return min(found)[1] if found else None


def test_own_notices_match_plain_cosine(spark):
    # Made-up files: each notice as it is, shortened, mixed with other words, and ordinary prose.
    texts = [t for _, t in NOTICES] + [" ".join(t.split()[1:]) for _, t in NOTICES]
    texts += [f"x\n# {t} and so on\ny" for _, t in NOTICES]
    texts += [None, "", "the work of the version is under this", "license", "MIT", "a public license of 2.0 parts"]
    files = spark.createDataFrame([(i, f"d{i}/f.py", t) for i, t in enumerate(texts)], "id long, path string, text string")
    got = {r.id: r.license for r in scan_licenses(files).collect()}
    assert got == {i: cosine_match(t) for i, t in enumerate(texts)}


def test_common_one_line_headers_are_found(spark):
    apache = 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
    bsd = [
        "# Redistribution and use in source and binary forms, with or without",
        "# modification, are permitted provided that the following conditions are met:",
    ]
    files = spark.createDataFrame([(i, f"{i}.py", t) for i, t in enumerate([apache, *bsd])], "id long, path string, text string")
    assert {r.id: r.license for r in scan_licenses(files).collect()} == {0: "Apache-2.0", 1: "BSD-3-Clause", 2: "BSD-3-Clause"}


def test_nearest_directory_counts(spark):
    mit, gpl, apache = NOTICES[13][1], NOTICES[10][1], NOTICES[0][1]
    rows = [
        (1, "LICENSE", mit), (2, "a.py", "x"), (3, "a/b/c/d.py", None), (4, "a/b/COPYING.txt", gpl), (5, "a/b/e.py", ""),
        (6, "a/bb/f.py", "x"), (7, "a/b/g.py", "# " + apache), (8, "/a//b/h.py", "x"), (9, None, None), (10, "a/NOTICE", "nothing"),
    ]
    files = spark.createDataFrame(rows, "id long, path string, text string")
    got = {r.id: (r.license, r.origin) for r in scan_licenses(files).collect()}
    near, top = ("GPL-3.0", "inherited"), ("MIT", "inherited")
    assert got == {
        1: ("MIT", "own"), 2: top, 3: near, 4: ("GPL-3.0", "own"), 5: near, 6: top, 7: ("Apache-2.0", "own"), 8: near, 9: top, 10: top,
    }


def test_wrapped_headers_tags_and_licence_texts(spark):
    # Made-up source files with common headers, wrapped as editors wrap them.
    gpl = """# frob: a tool
# Copyright (C) 2020 A. Person
#
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
import os
"""
    lesser = gpl.replace("GNU General", "GNU Lesser General").replace("version 2 of", "version 3 of").replace("#", " *")
    rows = [("GPL-2.0", "a.py", gpl), ("LGPL-3.0", "a.c", "/*\n" + lesser.replace("import os", " */\nint x;"))]
    rows += [("MIT", "b.c", "/* SPDX-License-Identifier: MIT */\nint x;"), ("Zlib OR MIT", "c.c", "// SPDX-License-Identifier: Zlib OR MIT\n")]
    rows += [(name, f"{i}/LICENSE", text) for i, (name, text) in enumerate(licence_texts())]
    # Licence files without their titles, and a long comment.
    rows += [(name, f"{i}/COPYING", text[len(text) // 8 :]) for i, (name, text) in enumerate(licence_texts()) if name in ("GPL-2.0", "MPL-2.0")]
    rows += [(None, "long.py", "# the work of a program\n" * 50_000)]
    files = spark.createDataFrame([(i, p, t) for i, (_, p, t) in enumerate(rows)], "id long, path string, text string")
    got = {r.id: r.license for r in scan_licenses(files).collect()}
    assert got == {i: name for i, (name, _, _) in enumerate(rows)}


def test_bsd_licences_are_told_apart(spark):
    two, three = (next(t for name, t in reversed(HEADERS) if name == f"BSD-{n}-Clause") for n in (2, 3))
    wrap = lambda text: textwrap.fill(text, 70)
    comment = lambda text: textwrap.indent(wrap(text), "# ") + "\nimport os\n"
    rows = [("a/LICENSE", wrap(two)), ("a/x.py", ""), ("b/LICENSE", wrap(three)), ("b/x.py", None), ("c.py", comment(two)), ("d.py", comment(three))]
    files = spark.createDataFrame([(i, p, t) for i, (p, t) in enumerate(rows)], "id long, path string, text string")
    got = [r.license for r in scan_licenses(files).orderBy("id").collect()]
    assert got == [f"BSD-{n}-Clause" for n in (2, 2, 3, 3, 2, 3)]


def test_unknown_licence_file_stops_inheritance(spark):
    rows = [(1, "LICENSE", NOTICES[13][1]), (2, "a/LICENSE", "All rights are ours."), (3, "a/b/f.py", "x"), (4, "c/f.py", "x")]
    files = spark.createDataFrame(rows, "id long, path string, text string")
    got = {r.id: (r.license, r.origin) for r in scan_licenses(files).collect()}
    assert got == {1: ("MIT", "own"), 2: (None, None), 3: (None, None), 4: ("MIT", "inherited")}


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "id long, path string, text string")).collect() == []

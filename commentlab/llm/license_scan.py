"""Licences of files, from their own text or from the directories above them.

Every line, every paragraph and the leading comment of a file are compared with
known notices and file headers by the cosine of their TF-IDF vectors, and licence
files as a whole with the full texts of licences.  A part can only be similar
enough if the terms it shares with a notice make up enough of that notice's
vector and of its own, so other parts are passed over before they are shuffled.
Where several texts match, the one with the most matching words decides: licences
share sentences, which say less than a whole header.  SPDX tags name their licence
themselves.  A file's own notice counts first; a file
without one inherits the licence of the nearest directory above it that has a
licence file, and none if that file's licence is unknown.
"""

from __future__ import annotations

from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Least cosine of a part of a file and a notice.
SIMILARITY = 0.7
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.\-_].*)?$"

#: Licence files that settle the licence of their directory even if it is unknown;
#: notice files often hold nothing but credits.
SETTLES = r"(?i)^(licen[cs]e|copying)([.\-_].*)?$"
SPDX_TAG = r"SPDX-License-Identifier:[ \t]*([\w.+:()-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+:()-]+)*)"
#: A line without letters and digits, which ends a paragraph.
_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
_COMMENT = (
    r"^\s*+(?:/\*[\s\S]*?\*/|<!--[\s\S]*?-->|\"\"\"[\s\S]*?\"\"\"|"
    r"(?:[^\S\n]*+(?:#|//|--|;|%|dnl\b)[^\n]*+(?:\n|$))++)"
)

#: English words that say little about a licence.
COMMON_WORDS = frozenset(
    "a all and any are as at be but by can do for free from have if in is it may no not of on or other that the this to "
    "under use was will with work you your".split()
)

#: SPDX identifiers with the notices that name them in files.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]


_GNU = [
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
]
_GNU_TERMS = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {0} as published by "
    "the Free Software Foundation, either version {1} of the License, or (at your option) any later version."
)
_GNU_WARRANTY = (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for more details. You should have "
    "received a copy of the {0} along with this program. If not, see <https://www.gnu.org/licenses/>."
)
_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
    "the License. You may obtain a copy of the License at"
)
_BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
_BSD_3 = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
_BSD_WARRANTY = (
    ' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF "
    "THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
    "persons to whom the Software is furnished to do so, subject to the following conditions:"
)
_MIT_WARRANTY = (
    " The above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    'Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED '
    "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT "
    "OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
#: SPDX identifiers with whole file headers and the titles of licence texts.
HEADERS = [
    *[(name, _GNU_TERMS.format(*of)) for name, *of in _GNU],
    *[(name, (_GNU_TERMS + _GNU_WARRANTY).format(*of)) for name, *of in _GNU],
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("Apache-2.0", _APACHE),
    (
        "Apache-2.0",
        _APACHE + " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY '
        "KIND, either express or implied. See the License for the specific language governing permissions and limitations "
        "under the License.",
    ),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-2-Clause", _BSD_2 + _BSD_WARRANTY),
    ("BSD-3-Clause", _BSD_2 + _BSD_3),
    ("BSD-3-Clause", _BSD_2 + _BSD_3 + _BSD_WARRANTY),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("MIT", _MIT),
    ("MIT", _MIT + _MIT_WARRANTY),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
]


def licence_texts() -> list[tuple[str, str]]:
    """SPDX identifiers with the full texts of their licences."""
    kept = [f for f in resources(__package__).joinpath("licence_texts").iterdir() if f.name.endswith(".txt")]
    short = [("BSD-2-Clause", _BSD_2 + _BSD_WARRANTY), ("BSD-3-Clause", _BSD_2 + _BSD_3 + _BSD_WARRANTY), ("MIT", "MIT License " + _MIT + _MIT_WARRANTY)]
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in kept) + short


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:\.[0-9]+)*"), F.lit(0))


def _weigh(counts: DataFrame, idf: DataFrame, unseen: float, keys: list[str]) -> DataFrame:
    """Rows ``keys, term, n`` with ``weight``, their TF-IDF weights of unit length."""
    weighed = counts.join(F.broadcast(idf), "term", "left").withColumn(
        "weight", F.col("n") * F.coalesce("idf", F.lit(unseen))
    )
    norm = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy(*keys)))
    return weighed.select(*keys, "term", "n", (F.col("weight") / norm).alias("weight"))


def _vectors(notices: DataFrame, count: Column) -> tuple[DataFrame, DataFrame, float]:
    """Weights of each notice's terms, the terms' idf, and the idf of terms in no notice."""
    counts = (
        notices.select("license", "notice", F.explode(_terms(F.col("text"))).alias("term"))
        .groupBy("license", "notice", "term")
        .agg(count.alias("n"))
    )
    total = notices.count()
    rarity = lambda df: F.log((1 + F.lit(total)) / (1 + df)) + 1
    idf = counts.groupBy("term").agg(rarity(F.count(F.lit(1))).alias("idf"))
    unseen = notices.sparkSession.range(1).select(rarity(F.lit(0))).first()[0]
    return _weigh(counts, idf, unseen, ["license", "notice"]), idf, unseen


def _may_match(terms: Column, lists: list[tuple[DataFrame, DataFrame, float]], similarity: float) -> Column:
    """Whether the terms can reach ``similarity`` with any notice of the lists.

    Let B be the squared length that a notice's unit vector keeps on the shared
    terms, S that of the part's own weights on terms of any notice, and U at least
    that of its other terms.  A squared cosine is at most B * S / (S + U), so no match
    fails this.  It needs one of the telling terms, which are looked for first:
    without them, what is left of each notice is too short.
    """
    least = similarity**2 - 1e-9
    # Terms are letters, digits and dots, so they need no escapes.
    strings = lambda found: F.expr("array(" + ", ".join(f"'{t}'" for t in found) + ")")
    doubles = lambda found: F.expr("array(" + ", ".join(f"{w!r}D" for w in found) + ")")
    telling: set[str] = set()
    checks = []
    for vectors, idf, unseen in lists:
        notices: dict = {}
        for row in vectors.collect():
            notices.setdefault(row["notice"], {})[row["term"]] = row["weight"] ** 2
        if not notices:
            continue
        for notice in notices.values():
            rest = 1.0
            for term in sorted(notice, key=lambda t: (t in COMMON_WORDS, -notice[t], t)):
                if rest < least:
                    break
                telling.add(term)
                rest -= notice[term]
        rarity = {row["term"]: row["idf"] for row in idf.collect()}
        checks.append((rarity, list(notices.values()), unseen))
    if not checks:
        return F.lit(False)
    known = sorted(set().union(*(rarity for rarity, _, _ in checks)))

    def facts(term: str) -> Column:
        """What each list says of a term: its squared idf, also as 0 if it is in no notice, and its part of each notice."""
        return F.array(
            *[
                F.struct(
                    F.lit(rarity.get(term, 0.0) ** 2).alias("own"),
                    F.lit(rarity.get(term, unseen) ** 2).alias("idf"),
                    doubles(n.get(term, 0.0) for n in notices).alias("squares"),
                )
                for rarity, notices, unseen in checks
            ]
        )

    of_terms = F.array(*map(facts, known))
    total = lambda values, of: F.aggregate(values, F.lit(0.0), lambda sum_, x: sum_ + of(x))

    def matches(found: Column) -> Column:
        def held(term: Column) -> Column:
            times = (F.size(found) - F.size(F.array_remove(found, term))).cast("double")
            return F.struct(times.alias("n"), F.element_at(of_terms, F.array_position(strings(known), term).cast("int")).alias("lists"))

        def enough(shared: Column) -> Column:
            reached = F.lit(False)
            for k, (_, notices, unseen) in enumerate(checks):
                own = total(shared, lambda t: t["n"] * t["n"] * t["lists"][k]["own"])
                all_ = total(shared, lambda t: t["n"] * t["n"] * t["lists"][k]["idf"])
                others = (F.size(found) - total(shared, lambda t: t["n"])) * unseen**2
                # Both sums are worked out once per part, as an element of an array.
                share = F.array(F.struct(own.alias("own"), (least * (all_ + others)).alias("needed")))
                kept = lambda notice: total(shared, lambda t: F.element_at(t["lists"][k]["squares"], notice))
                numbers = F.expr(f"sequence(1, {len(notices)})")
                # No notice keeps more than its whole length of 1, so most parts end at the first test.
                near = lambda s: (s["own"] >= s["needed"]) & F.exists(numbers, lambda n: kept(n) * s["own"] >= s["needed"])
                reached = reached | F.exists(share, near)
            return reached

        shared = F.transform(F.array_intersect(found, strings(known)), held)
        return F.arrays_overlap(found, strings(sorted(telling))) & F.exists(F.array(shared), enough)

    return F.exists(F.array(terms), matches)


def _count_terms(parts: DataFrame, count: Column) -> DataFrame:
    """``id, part, term, n`` of the parts ``id, part`` of files, written once for all that reads them."""
    terms = parts.select(F.struct("id").alias("id"), F.xxhash64("part").alias("part"), F.explode(_terms(F.col("part"))).alias("term"))
    return terms.groupBy("id", "part", "term").agg(count.alias("n")).checkpoint()


def _cosines(counts: DataFrame, weights: tuple[DataFrame, DataFrame, float], similarity: float) -> DataFrame:
    """``id, license, similarity, matched`` of the parts of files that are near enough to a notice;
    ``matched`` is the similarity times the number of terms that both hold."""
    vectors, idf, unseen = weights
    return (
        _weigh(counts, idf, unseen, ["id", "part"])
        .join(F.broadcast(vectors.withColumnsRenamed({"weight": "theirs", "n": "their_n"})), "term")
        .groupBy("id", "part", "license", "notice")
        .agg(F.sum(F.col("weight") * F.col("theirs")).alias("similarity"), F.sum(F.least("n", "their_n")).alias("shared"))
        .filter(F.col("similarity") >= similarity)
        .select("id.id", "license", "similarity", (F.col("similarity") * F.col("shared")).alias("matched"))
    )


def _ancestors(directory: Column) -> Column:
    """The directory and all above it, each with its depth; the root is the empty path."""
    parts = F.filter(F.split(directory, "/"), lambda p: p != "")
    return F.transform(
        F.sequence(F.lit(0), F.size(parts)),
        lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("directory")),
    )


def scan_licenses(files: DataFrame, notices: DataFrame | None = None, similarity: float = SIMILARITY) -> DataFrame:
    """``id, path, license, similarity, origin`` for rows ``id, path, text``.

    ``origin`` is ``own`` for a notice in the file and ``inherited`` for one in a
    licence file of the nearest directory above, the file's own included.  Both
    columns and the similarity are null where there is neither, or where that
    licence file is of no known licence.  Ties go to the licence first in the
    alphabet.  ``notices`` has columns ``license, text``, is a list short enough for
    one machine, and takes the place of all known notices, headers and licence
    texts.  SPDX tags count as they are written.  Null paths lie at the root, null
    texts are empty.  Ids are unique; a null id is like any other value.
    """
    spark = files.sparkSession
    listed = lambda rows: spark.createDataFrame(rows, "license string, text string")
    known_notices = [notices] if notices is not None else [listed(NOTICES), listed(HEADERS)]
    whole_texts = notices if notices is not None else listed(licence_texts())
    keyed = lambda df: df.withColumn("notice", F.xxhash64("license", "text"))
    plain = F.count(F.lit(1))
    # In long texts, common words would outweigh all others by their number.
    damped = 1 + F.log(plain)
    weights = [_vectors(keyed(n), plain) for n in known_notices]
    path = F.coalesce("path", F.lit(""))
    name = F.substring_index(path, "/", -1)
    places = files.select(
        "id",
        "path",
        F.array_join(F.filter(F.split(F.regexp_replace(path, "[^/]*$", ""), "/"), lambda p: p != ""), "/").alias("directory"),
        name.rlike(LICENCE_FILE).alias("is_licence"),
        name.rlike(SETTLES).alias("settles"),
    )
    paragraphs = F.filter(F.split("text", _BREAK), lambda p: F.contains(p, F.lit("\n")))
    parts = F.array_distinct(F.concat(F.split("text", "\n"), paragraphs, F.array(F.regexp_extract("text", _COMMENT, 0))))
    near = files.select(
        "id", F.explode(F.filter(parts, lambda p: _may_match(_terms(p), weights, similarity))).alias("part")
    ).checkpoint()
    whole = files.filter(name.rlike(LICENCE_FILE)).select("id", F.col("text").alias("part"))
    tags = files.select("id", F.explode(F.regexp_extract_all("text", F.lit(SPDX_TAG), F.lit(1))).alias("license"))
    cosines = _cosines(_count_terms(whole, damped), _vectors(keyed(whole_texts), damped), similarity).unionByName(
        tags.withColumns({"similarity": F.lit(1.0), "matched": F.lit(float("inf"))})
    )
    counts = _count_terms(near, plain)
    for of in weights:
        cosines = cosines.unionByName(_cosines(counts, of, similarity))
    best = F.struct((-F.round("matched", 6)).alias("rank"), F.col("license"), F.round("similarity", 9).alias("similarity"))
    own = cosines.groupBy("id").agg(F.min(best).alias("own"))
    own = own.withColumnRenamed("id", "of").checkpoint()
    known = places.join(own, F.col("id").eqNullSafe(F.col("of")), "left").drop("of")
    # Of several licence files in a directory, those of a known licence count; min passes over nulls.
    licensed = (
        known.filter("settles or is_licence and own is not null").groupBy("directory").agg(F.struct(F.min("own").alias("own")).alias("above"))
    )
    nearest = (
        places.select("directory")
        .distinct()
        .select(F.col("directory").alias("below"), F.explode(_ancestors(F.col("directory"))).alias("a"))
        .select("below", "a.*")
        .join(licensed, "directory")
        .groupBy("below")
        .agg(F.max_by("above", "depth").alias("above"))
        .withColumnRenamed("below", "directory")
    )
    found = F.coalesce("own", "above.own")
    return known.join(nearest, "directory", "left").select(
        "id",
        "path",
        found["license"].alias("license"),
        found["similarity"].alias("similarity"),
        F.when(F.col("own").isNotNull(), "own").when(F.col("above.own").isNotNull(), "inherited").alias("origin"),
    )

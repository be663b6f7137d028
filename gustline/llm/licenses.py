"""Licences of files by TF-IDF cosine to templates, inherited down folders.

Lines are compared with one-line licence statements and titles, and windows
of words, which run across line breaks, with statements, standard headers,
SPDX tags and the telling passages of full licence texts.  A window lies
around each distinctive word of a template, as long as the template.  The
best cosine above a threshold is the file's own licence.  A
licence file (LICENSE, COPYING, NOTICE, ...) licenses its folder: files
without a statement of their own take the licence of the nearest folder
above them that has one.  Everything is column expressions and joins.
"""

from __future__ import annotations

import json
import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.store import saved, table

# Usual one-line statements by SPDX identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License"),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Released under CC0 1.0"),
)
# Titles that say too little to be looked for within a sentence.
TITLES = (("MIT", "MIT License"), ("MIT", "The MIT License (MIT)"), ("BSD-3-Clause", "BSD 3-Clause License"), ("BSD-2-Clause", "BSD 2-Clause License"))
_GNU_HEADER = (
    "{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} Public License "
    "as published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version"
)
_GNU = (
    ("GPL-3.0", "General", "3", "29 June 2007"), ("GPL-2.0", "General", "2", "June 1991"), ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"), ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
)
_CREATIVE_COMMONS = (
    ("CC-BY-4.0", "Attribution"), ("CC-BY-SA-4.0", "Attribution-ShareAlike"), ("CC-BY-NC-4.0", "Attribution-NonCommercial"),
    ("CC-BY-ND-4.0", "Attribution-NoDerivatives"), ("CC-BY-NC-SA-4.0", "Attribution-NonCommercial-ShareAlike"),
    ("CC-BY-NC-ND-4.0", "Attribution-NonCommercial-NoDerivatives"),
)
_TAGS = ("Apache-2.0", "MIT", "BSD-3-Clause", "BSD-2-Clause", "MPL-2.0", "CC0-1.0", *(g[0] for g in _GNU), *(c[0] for c in _CREATIVE_COMMONS))
# Standard headers, SPDX tags and passages that tell full licence texts apart.
PASSAGES = (
    *((name, f"SPDX-License-Identifier: {name}") for name in _TAGS),
    *((g[0], f"SPDX-License-Identifier: {g[0]}-{which}") for g in _GNU for which in ("only", "or-later")),
    *((name, _GNU_HEADER.format("This program", kind, version)) for name, kind, version, _ in _GNU),
    *((name, f"GNU {kind} Public License Version {version}, {day}") for name, kind, version, day in _GNU),
    *((name, f"Creative Commons {kind} 4.0 International Public License") for name, kind in _CREATIVE_COMMONS),
    *((name, f"licensed under a Creative Commons {kind} 4.0 International License") for name, kind in _CREATIVE_COMMONS),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission",
    ),
    (
        "BSD-2-Clause",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
        "in the documentation and/or other materials provided with the distribution. This software is provided by the copyright holders "
        "and contributors as is and any express or implied warranties, including, but not limited to, the implied warranties of "
        "merchantability and fitness for a particular purpose are disclaimed",
    ),
)
TERM = r"[a-z0-9]+(?:[.+-][a-z0-9]+)*"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice|unlicense)([.-][^/]*)?$"


@dataclass(frozen=True)
class LicenceConfig:
    """``templates`` are compared with lines and windows, ``titles`` only
    with lines and ``passages`` only with windows."""

    templates: tuple[tuple[str, str], ...] = TEMPLATES
    titles: tuple[tuple[str, str], ...] = TITLES
    passages: tuple[tuple[str, str], ...] = PASSAGES
    least_cosine: float = 0.7


def terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def term_weights(files: DataFrame, config: LicenceConfig) -> tuple[dict[str, float], float]:
    """Inverse document frequency, over all texts, of the templates' terms,
    and the weight of any other term (as if no text had it)."""
    spark = files.sparkSession
    every = [*config.titles, *config.templates, *config.passages]
    words = spark.createDataFrame(every, "id string, t string").select(F.explode(terms(F.col("t"))).alias("w"))
    vocabulary = sorted({r["w"] for r in words.collect()})
    known = F.array(*map(F.lit, vocabulary))
    has = F.array_intersect(F.split(F.lower("text"), r"[\s,;:()]+|\.(?=\s|$)"), known)
    counts = {r["w"]: r["n"] for r in files.select(F.explode(has).alias("w")).groupBy("w").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = files.count()
    return {w: math.log((1 + total) / (1 + counts.get(w, 0))) + 1 for w in vocabulary}, math.log(1 + total) + 1


def _anchors(vectors: list[dict[str, float]], least: float) -> list[str]:
    """Terms without which no text can reach the threshold: what is left of
    every unit template has a norm, and so a cosine, below it."""
    left, chosen = [dict(v) for v in vectors], []
    while open_ := [v for v in left if math.sqrt(sum(x * x for x in v.values())) >= least - 1e-9]:
        gain: dict[str, float] = {}
        for v in open_:
            for w, x in v.items():
                gain[w] = gain.get(w, 0) + x * x
        best = max(sorted(gain), key=gain.get)
        chosen.append(best)
        for v in left:
            v.pop(best, None)
    return chosen


def _fewest_shared(vector: dict[str, float], least: float) -> int:
    """The fewest terms that a text reaching the threshold shares with a unit
    template: the cosine is at most the norm of the shared part."""
    total, n = 0.0, 0
    for x in sorted(vector.values(), reverse=True):
        if math.sqrt(total) >= least - 1e-9:
            break
        total, n = total + x * x, n + 1
    return n


def statements(files: DataFrame, config: LicenceConfig = LicenceConfig()) -> DataFrame:
    """``files`` (path, text, ...) without text, with the licence stated in
    each (null if none) and its cosine."""
    rows = files.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    idf, rare = term_weights(rows, config)
    every = [(i, *t) for i, t in enumerate([*config.titles, *config.templates, *config.passages])]
    split = files.sparkSession.createDataFrame(every, "i int, id string, t string").select("i", "id", terms(F.col("t")).alias("w"))
    templates = []
    for _, name, words in sorted(split.collect()):
        raw = {w: words.count(w) * idf[w] for w in words}
        norm = math.sqrt(sum(x * x for x in raw.values()))
        templates.append((name, words, {w: x / norm for w, x in raw.items()}))
    for_lines, for_windows = templates[: len(config.titles) + len(config.templates)], templates[len(config.titles) :]
    # One literal for a whole table: a literal for each number takes minutes to build.
    lookup = lambda values, kind: F.from_json(F.lit(json.dumps(values)), f"map<string,{kind}>")
    strings = lambda values: F.array(*map(F.lit, sorted(values))).cast("array<string>")
    weight, vocabulary = lookup(idf, "double"), strings(idf)

    def square(own: Column, w: Column) -> Column:
        times = F.size(own) - F.size(F.array_remove(own, w))
        return F.pow(times * F.coalesce(weight[w], F.lit(rare)), F.lit(2.0))

    def reachable(own: Column) -> Column:
        """False if the terms that no template has keep the cosine below the
        threshold.  This spares long lines the full comparison."""
        known = F.aggregate(F.array_intersect(own, vocabulary), F.lit(0.0), lambda s, w: s + square(own, w))
        other = F.size(F.array_except(own, vocabulary)) * rare**2
        return known * (1 + 1e-9) >= (known + other) * config.least_cosine**2

    def comparison(chosen: list):
        """A function from an array of terms to its best (cosine, licence)."""
        names, nothing = [t[0] for t in chosen], F.array(*[F.lit(0.0)] * len(chosen))
        known = sorted({w for t in chosen for w in t[1]})
        by_term = lookup({w: [t[2].get(w, 0.0) * idf[w] for t in chosen] for w in known}, "array<double>")

        def compare(own: Column) -> Column:
            dots = F.aggregate(own, nothing, lambda s, w: F.zip_with(s, F.coalesce(by_term[w], nothing), lambda a, b: a + b))
            norm = F.sqrt(F.aggregate(F.array_distinct(own), F.lit(0.0), lambda s, w: s + square(own, w)))
            scored = F.zip_with(dots, F.array(*map(F.lit, names)), lambda d, n: F.struct((d / F.greatest(norm, F.lit(1e-9))).alias("cosine"), n.alias("licence")))
            return F.array_max(scored)

        return compare

    telling = _anchors([t[2] for t in for_lines], config.least_cosine)
    anchors = "|".join(w.replace(".", r"\.").replace("+", r"\+") for w in telling)

    # Where a window starts before each distinctive word, its length, and how
    # many of the template's terms it must hold to reach the threshold at all.
    around: dict[str, list[dict]] = {}
    for _, words, vector in for_windows:
        need = _fewest_shared(vector, config.least_cosine)
        for w in _anchors([vector], config.least_cosine):
            around.setdefault(w, []).extend(
                {"before": i, "length": len(words), "need": need, "terms": list(vector)} for i, x in enumerate(words) if x == w
            )
    places = lookup(around, "array<struct<before:int,length:int,need:int,terms:array<string>>>")
    # Few texts share enough terms with any template; only those are looked at line by line and word by word.
    rows = rows.withColumn("words", terms(F.col("text"))).withColumn("found", F.array_intersect("words", vocabulary))
    lines = F.when(F.arrays_overlap("found", strings(telling)), F.split("text", r"[\r\n]+")).otherwise(strings([]))
    lines = F.filter(lines, lambda x: x.rlike(rf"(?i)(?<![a-z0-9])({anchors})(?![a-z0-9])"))
    in_lines = F.array_max(F.transform(F.filter(F.transform(lines, terms), reachable), comparison(for_lines)))
    enough = lambda w: F.exists(places[w], lambda p: F.size(F.array_intersect("found", p.terms)) >= p.need)
    holds = F.exists(F.array_intersect("found", strings(around)), enough)
    rows = rows.withColumn("words", F.when(holds, F.col("words")).otherwise(strings([])))
    hits = F.filter(F.transform("words", lambda w, i: F.when(w.isin(*around), F.struct(w.alias("w"), i.alias("i")))), lambda h: h.isNotNull())
    start = lambda h, p: F.greatest(h.i - p.before + 1, F.lit(1))
    shared = lambda h, p: F.size(F.array_intersect(F.slice("words", start(h, p), p.length), p.terms))
    window = lambda h: F.transform(
        F.filter(places[h.w], lambda p: shared(h, p) >= p.need), lambda p: F.struct(start(h, p).alias("start"), p.length.alias("length"))
    )
    rows = rows.withColumn("windows", F.array_distinct(F.flatten(F.transform(hits, window))))
    in_windows = F.array_max(F.transform(F.transform("windows", lambda x: F.slice("words", x.start, x.length)), comparison(for_windows)))
    best = F.greatest(in_lines, in_windows)
    rows = rows.withColumn("best", best)
    good = F.col("best.cosine") >= config.least_cosine
    return rows.select(
        *[c for c in files.columns if c != "text"],
        F.when(good, F.col("best.licence")).alias("stated"), F.when(good, F.least(F.col("best.cosine"), F.lit(1.0))).alias("cosine"),
    )


def with_licences(files: DataFrame, config: LicenceConfig = LicenceConfig()) -> DataFrame:
    """Add ``licence``, ``cosine`` and ``licensed_by`` to ``files`` and drop ``text``;
    columns of these names are replaced, all others come back as they were.

    ``path`` uses ``/``.  licensed_by is ``statement`` for a licence in the
    file itself, the folder whose licence file applies (``/`` for the top),
    or null without any.  If a folder has several licence files, the best
    cosine counts, then the first name.  Rows without path have no folder;
    null and empty texts state nothing; repeated rows all stay.
    """
    others = [c for c in files.columns if c not in ("path", "text", "licence", "cosine", "licensed_by")]
    packed = files.select("path", "text", F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)]).alias("others"))
    found = saved(statements(packed, config), "licences")
    slash = F.concat(F.lit("/"), F.regexp_replace("path", r"^/+", ""))
    found = found.withColumn("folder", F.regexp_extract(slash, r"^(.*/)[^/]*$", 1))
    folders = (
        found.where(F.col("stated").isNotNull() & F.col("path").rlike(LICENCE_FILE))
        .groupBy(F.col("folder").alias("above")).agg(F.min(F.struct((-F.col("cosine")).alias("c"), F.col("stated").alias("licence"))).alias("given"))
        .select("above", F.col("given.licence").alias("given"))
    )
    parts = F.split(F.rtrim("folder", F.lit("/")), "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))
    # Written out, since Spark then knows how small it is and need not gather a
    # folder's files in one task to join them.
    nearest = saved(
        found.where("folder is not null").select("folder").distinct().select("folder", F.explode(above).alias("above"))
        .join(folders, "above").groupBy("folder").agg(F.max(F.struct(F.length("above").alias("n"), "above", "given")).alias("near")),
        "folder_licences",
    )
    rows = found.join(nearest, "folder", "left")
    return rows.select(
        *[F.col("path") if c == "path" else F.col(f"others.c{others.index(c)}").alias(c) for c in files.columns if c == "path" or c in others],
        F.coalesce("stated", "near.given").alias("licence"), "cosine",
        F.when(F.col("stated").isNotNull(), F.lit("statement")).otherwise(F.col("near.above")).alias("licensed_by"),
    )


def is_notice(text: Column, config: LicenceConfig = LicenceConfig()) -> Column:
    """True for a text of which one licence statement or title, on a line of
    its own, is at least half: a licence notice with hardly any other text."""
    known = [t for _, t in (*config.titles, *config.templates)]
    plain = lambda x: F.array_join(terms(x), " ")
    stated = F.exists(
        F.split(text, r"[\r\n]+"),
        lambda x: (2 * F.length(x) >= F.length(text)) & plain(x).isin(*[" ".join(re.findall(TERM, t.lower())) for t in known]),
    )
    # Longer texts cannot be notices, whatever stands around the statement.
    return F.when(F.length(text) <= 4 * max(map(len, known)), stated).otherwise(F.lit(False))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence of every document, filed as source/language/id.

    Documents have no file names.  One that is little more than a licence
    notice is filed as source/language/LICENSE.id, and so licenses those
    beside it that state nothing; ``licensed_by`` tells which these are.
    """
    part = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("unknown"))
    docs = table(spark, tables_dir, "documents")
    name = F.concat(F.when(is_notice(F.col("text")), F.lit("LICENSE.")).otherwise(F.lit("")), part("doc_id"))
    path = F.concat_ws("/", part("source"), part("lang"), name)
    return with_licences(docs.select("doc_id", path.alias("path"), "text"))

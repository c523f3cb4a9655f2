"""Find the licence of every file in a source tree.

A file's licence is named by an SPDX line, by a licence text, standard header or notice
that it holds anywhere, by a title line, or by a line like a notice.  A text is held if
enough of its word triples are in the file, so line breaks, comment signs and what stands
around it do not matter.  Lines are compared with notices by the cosine of sparse TF-IDF
vectors, with document frequencies taken over all files.  A file without a notice of
its own inherits from the nearest directory above it that holds a licence file.
"""

from __future__ import annotations

import math
import re
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Usual one-line notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "ISC": "Permission to use, copy, modify, and distribute this software for any purpose is hereby granted.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
# Licences whose name alone is a usual title line.
_TITLES = {"mit": "MIT", "isc": "ISC", "bsd 2-clause": "BSD-2-Clause", "bsd 3-clause": "BSD-3-Clause"}
_TITLE = rf"(?im)^[^\w\r\n]*(?:the )?({'|'.join(_TITLES)}) licen[sc]e(?: \(\w+\))?[^\w\r\n]*$"
_SPDX_ID = r"\(*[\w.+:-]*\w\+?\)*"
_SPDX = rf"(?i)SPDX-License-Identifier:[ \t]*({_SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_ID})*)"
_SPLIT = r"[^\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _SPLIT), lambda w: w != "")


def line_matches(files: DataFrame, notices: dict[str, str], least: float) -> DataFrame:
    """``path``, ``license``, ``score``: the best notice of every file that has one.

    Words outside the notices weigh like the rarest word.  The commonest notice words
    together cannot reach ``least``, so only lines with another one are compared."""
    terms = {name: [w for w in re.split(r"[\W_]+", text.lower()) if w] for name, text in notices.items()}
    vocabulary = sorted({w for words in terms.values() for w in words})
    spark = files.sparkSession
    # The vocabulary is that of the given notices: a few words, broadcast by size.
    known = spark.createDataFrame([(w,) for w in vocabulary], "word string")
    held = files.select(F.explode(F.array_intersect(_words(F.col("text")), F.array(*map(F.lit, vocabulary)))).alias("word"))
    seen = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    total = files.count()
    idf = {w: math.log((total + 1) / (seen.get(w, 0) + 1)) + 1 for w in vocabulary}
    highest = math.log(total + 1) + 1
    weights = []
    for name, words in terms.items():
        vector = {w: words.count(w) * idf[w] for w in words}
        length = math.sqrt(sum(v * v for v in vector.values()))
        weights += [(name, w, v / length, idf[w]) for w, v in vector.items()]
    common: set[str] = set()
    for word in sorted(vocabulary, key=lambda w: (idf[w], w)):
        reach = max(sum(v * v for n, w, v, _ in weights if n == name and w in common | {word}) for name in terms)
        if math.sqrt(reach) >= least:
            break
        common.add(word)
    telling = "|".join(w for w in vocabulary if w not in common)

    lines = files.select("path", F.posexplode(F.split("text", r"[\r\n]+")).alias("line", "text"))
    lines = lines.where(F.col("text").rlike(rf"(?i)(?<![\p{{L}}\p{{N}}])(?:{telling})(?![\p{{L}}\p{{N}}])"))
    counted = lines.select("path", "line", F.size(_words(F.col("text"))).alias("words"), F.explode(_words(F.col("text"))).alias("word"))
    counted = counted.join(known, "word").groupBy("path", "line", "words", "word").agg(F.count(F.lit(1)).alias("times"))
    table = spark.createDataFrame(weights, "license string, word string, weight double, idf double")
    norms = counted.join(table.select("word", "idf").distinct(), "word").groupBy("path", "line", "words").agg(
        F.sum(F.pow(F.col("times") * F.col("idf"), 2)).alias("inside"), F.sum("times").alias("known")
    )
    norms = norms.select("path", "line", F.sqrt(F.col("inside") + (F.col("words") - F.col("known")) * highest**2).alias("norm"))
    dots = counted.join(table, "word").groupBy("path", "line", "license").agg(F.sum(F.col("times") * F.col("idf") * F.col("weight")).alias("dot"))
    scored = dots.join(norms, ["path", "line"]).withColumn("score", F.least(F.lit(1.0), F.col("dot") / F.col("norm"))).where(F.col("score") >= least)
    return scored.groupBy("path").agg(F.max(F.struct("score", "license")).alias("best")).select("path", "best.license", "best.score")


def license_texts() -> list[tuple[str, str]]:
    """SPDX identifier and wording of full licence texts and standard headers."""
    folder = Path(__file__).parent / "license_texts"
    return [(path.name.rsplit(".", 2)[0], path.read_text()) for path in sorted(folder.glob("*.txt"))]


def _triples(text: Column) -> Column:
    """Hashes of every three words in a row; the words are split once for all of them."""
    triple = lambda words: F.transform(words, lambda word, at: F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2)))
    return F.element_at(F.transform(F.array(_words(text)), lambda words: F.slice(triple(words), F.lit(1), F.greatest(F.lit(0), F.size(words) - 2))), 1)


def text_matches(files: DataFrame, texts: list[tuple[str, str]], least: float) -> DataFrame:
    """``path``, ``license``, ``score``, ``held``: of the texts with at least ``least`` of
    their word triples in a file, the one with the most there."""
    spark = files.sparkSession
    wanted = spark.createDataFrame([(at, *row) for at, row in enumerate(texts)], "at int, license string, text string")
    # A few thousand triples of the given texts, so they are listed and broadcast.
    listed = [(r["at"], r["license"], t, len(r["triples"])) for r in wanted.select("at", "license", F.array_distinct(_triples(F.col("text"))).alias("triples")).collect() for t in r["triples"]]
    table = spark.createDataFrame(listed, "at int, license string, triple long, size int")
    found = files.select("path", F.explode(F.array_distinct(_triples(F.col("text")))).alias("triple")).join(F.broadcast(table), "triple")
    found = found.groupBy("path", "at", "license", "size").agg(F.count(F.lit(1)).alias("held"))
    found = found.withColumn("score", F.least(F.lit(1.0), F.col("held") / F.col("size"))).where(F.col("score") >= least)
    return found.groupBy("path").agg(F.max(F.struct("held", "score", "license")).alias("best")).select("path", "best.license", "best.score", "best.held")


def named_licenses(files: DataFrame) -> DataFrame:
    """``path``, ``license``, ``spdx``: the licence that an SPDX or title line names."""
    spdx, title = F.regexp_extract("text", _SPDX, 1), F.lower(F.regexp_extract("text", _TITLE, 1))
    titles = F.create_map(*[F.lit(x) for pair in _TITLES.items() for x in pair])
    # Both kinds of line have this word part, which is found much faster than they are.
    named = files.where(F.contains(F.lower("text"), F.lit("licen"))).select("path", F.coalesce(F.nullif(spdx, F.lit("")), titles[title]).alias("license"), (spdx != "").alias("spdx"))
    return named.where("license is not null").groupBy("path").agg(F.max(F.struct("spdx", "license")).alias("best")).select("path", "best.license", "best.spdx")


def all_matches(files: DataFrame, notices: dict[str, str], least: float) -> DataFrame:
    """``path``, ``license``, ``score``: the best match of every file that has one.  An SPDX
    line goes first, then the longest text held, a title and the likest line."""
    names = named_licenses(files).select("path", F.struct(F.when(F.col("spdx"), 3).otherwise(1).alias("kind"), F.lit(0).cast("long").alias("held"), F.lit(1.0).alias("score"), "license").alias("best"))
    texts = text_matches(files, [*license_texts(), *notices.items()], least)
    texts = texts.select("path", F.struct(F.lit(2).alias("kind"), "held", "score", "license").alias("best"))
    lines = line_matches(files, notices, least).select("path", F.struct(F.lit(0).alias("kind"), F.lit(0).cast("long").alias("held"), "score", "license").alias("best"))
    every = names.unionByName(texts).unionByName(lines)
    return every.groupBy("path").agg(F.max("best").alias("best")).select("path", "best.license", "best.score")


def file_licenses(files: DataFrame, notices: dict[str, str] | None = None, least: float = 0.7) -> DataFrame:
    """The licence of every file.

    ``files`` has ``path`` (with ``/``) and ``text``; other columns are ignored.  Returns
    for every row ``path``, ``license`` (null if none), ``score`` (of the notice it comes
    from) and ``found_in``: the file itself or the directory it is inherited from.  Null
    texts have no notice, files without path no licence.  Of several licence files in a
    directory the best match counts.
    """
    files = files.select("path", "text")
    matches = all_matches(files, notices or NOTICES, least)
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    is_licence = F.col("path").rlike(r"(?i)(^|/)(licen[sc]e|copying|notice)[^/]*$")
    owned = matches.where(is_licence).groupBy(folder.alias("above")).agg(F.max(F.struct("score", "license")).alias("given"))
    # Directories, not files, look for their nearest licence: one row each.
    folders = files.where("path is not null").select(folder.alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda i: F.array_join(F.slice(steps, F.lit(1), i), "/"))
    nearest = folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(owned, "above")
    nearest = nearest.groupBy("folder").agg(F.max_by(F.struct("above", "given"), F.length("above")).alias("from"))
    own = matches.select(F.col("path").alias("own_path"), F.struct("score", "license").alias("own"))
    placed = files.select("path", folder.alias("in_folder")).join(own, F.col("path") == F.col("own_path"), "left")
    placed = placed.join(nearest, F.col("in_folder") == F.col("folder"), "left")
    given = F.coalesce("own", "from.given")
    return placed.select(
        "path", given["license"].alias("license"), given["score"].alias("score"), F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("from.above")).alias("found_in")
    )

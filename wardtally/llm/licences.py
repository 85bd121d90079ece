"""Licence of each file: named in the file itself, or inherited from the nearest directory above."""

from __future__ import annotations

import json
import re
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardtally.llm.common import stored

# Sentences by which files grant or name their licence, one a line.  A passage
# must hold what stands in brackets word for word.  Disclaimers are left out, as
# many licences share them.
_GNU = "under the terms of the [GNU {0}General Public License] as published by the Free Software Foundation, either [version {1}]"
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met
Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution"""
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software""",
    "Apache-2.0": "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "GPL-2.0": _GNU.format("", 2),
    "GPL-3.0": _GNU.format("", 3),
    "LGPL-2.1": _GNU.format("Lesser ", "2.1"),
    "LGPL-3.0": _GNU.format("Lesser ", 3),
    "AGPL-3.0": _GNU.format("Affero ", 3),
    "MPL-2.0": "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]",
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": _BSD + "\nNeither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "0BSD": _ISC,
    "ISC": _ISC + "\nprovided that the above copyright notice and this permission notice appear in all copies",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "GPL": ["GNU General Public License", "GNU GPL"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "ISC": ["ISC License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero"],
}
for _short, _long, _versions in [("GPL", "", ("2", "3")), ("LGPL", "Lesser ", ("2.1", "3")), ("AGPL", "Affero ", ("3",))]:
    for _v in _versions:
        NAMES[f"{_short}-{_v if '.' in _v else _v + '.0'}"] = [
            f"GNU {_long}General Public License{_between}{_v}" for _between in (", version ", " v", " v. ", " ")] + [
            f"{_short}{_between}{_v}" for _between in ("v", " v", " version ", " ")]
for _short, _long in [("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-NC", "-NonCommercial"), ("BY-ND", "-NoDerivatives"),
                      ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", "-NonCommercial-NoDerivatives")]:
    for _v in ("3.0", "4.0"):
        NAMES[f"CC-{_short}-{_v}"] = [f"CC {_short} {_v}", f"Creative Commons Attribution{_long} {_v}"]
TEMPLATES = {name: "\n".join(
    [TEXTS.get(name, "")] + [f"{way} under the [{n}]" for n in NAMES.get(name, ()) for way in ("Released", "Licensed")]
    + [f"Licensed under [{n}]" for n in NAMES.get(name, ())] + [f"[License: {name}]", f"SPDX-[License-Identifier: {name}]"])
    for name in {**TEXTS, **NAMES}}
# Longer sentences are compared in runs of about this many words, so that a part of one is found too.
RUN = 16
# Tags are no words; comments are, since many pages name their licence there.
TAG = r"</?[a-zA-Z][^<>]*>|&#?\w+;"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice|unlicense)[^/]*$"


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))


def _passages(templates: dict[str, str]) -> list[tuple[str, list[str], list[str]]]:
    """Licence, words and required phrases of each run of the templates' sentences."""
    out = []
    for name, text in templates.items():
        for line in filter(_words, text.split("\n")):
            words, phrases = _words(line), [" ".join(_words(p)) for p in re.findall(r"\[(.*?)\]", line)]
            size = len(words) if phrases else ceil(len(words) / ceil(len(words) / RUN))
            out += [(name, words[i:i + size], phrases) for i in range(0, len(words), size)]
    return out


def _anchors(words: list[str], phrases: list[str]) -> dict[str, int]:
    """Pairs of neighbouring words, with their places, that lead to a passage: one of its first phrase, or all but function words."""
    pairs = [(f"{a} {b}", i) for i, (a, b) in enumerate(zip(words, words[1:]))]
    if phrases:
        first = phrases[0].split()
        start = next(i for i in range(len(words)) if words[i:i + len(first)] == first)
        return dict([pairs[start if len(first) > 1 else max(0, start - 1)]])
    return dict([(p, i) for p, i in pairs if max(map(len, p.split())) > 4] or pairs)


def _dot(left: str | Column, right: str | Column, rarity: Column, unseen: float) -> Column:
    """Product of the TF-IDF vectors of two lists of words."""
    return F.aggregate(left, F.lit(0.0), lambda total, x: total + F.coalesce(F.try_element_at(rarity, x), F.lit(unseen)) ** 2
                       * F.size(F.filter(right, lambda y: y == x)))


def scan_licences(files: DataFrame, id_col: str = "page_id", path_col: str = "path", text_col: str = "html",
                  similarity: float = 0.5, templates: dict[str, str] | None = None) -> DataFrame:
    """Licence of every file: ``id_col``, ``licence``, ``origin`` and ``similarity``.

    Passages of a file, wherever its lines end, are compared with sentences of
    the same length in the templates (one a line, required phrases in
    brackets) by the cosine of their TF-IDF weights, which count words of few
    licences most.  Each word goes to the licences of the closest passage over
    it, from ``similarity`` on, and the licence with most words is the file's
    (``origin`` header).  Passages are compared where two neighbouring words
    stand as in the template.

    Other files take the licence of the nearest directory at or above their own
    which has one: that of its licence file (``licence_file``), else the one
    that over half of all files in it name (``directory``).  Of several licence
    files, most decide, then the first name.
    Files without either have null in all three columns, as have null texts
    outside such directories; a null path lies in no directory.
    """
    spark = files.sparkSession
    passages = _passages(templates or TEMPLATES)
    licences = {name for name, _, _ in passages}
    holders: dict[str, set[str]] = {}
    for name, words, _ in passages:
        for word in words:
            holders.setdefault(word, set()).add(name)
    unseen = log(1 + len(licences))
    # One literal instead of one for each word, which would slow down planning.
    rarity = F.from_json(F.lit(json.dumps({word: log(1 + len(licences) / len(names)) for word, names in holders.items()})),
                         "map<string,double>")
    rows = [(pair, place, name, words, phrases) for name, words, phrases in passages for pair, place in _anchors(words, phrases).items()]
    known = spark.createDataFrame(rows, "pair string, place int, licence string, known array<string>, phrases array<string>")
    known = known.withColumn("own", _dot("known", "known", rarity, unseen))

    plain = F.replace(F.lower(F.regexp_replace(text_col, TAG, " ")), F.lit("licence"), F.lit("license"))
    starts, pairs = {r[0].split()[0] for r in rows}, {r[0] for r in rows}
    # Exploding an array of one value keeps Spark from working the value out again wherever it is used.
    split = files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), F.explode(F.array(
        F.regexp_extract_all(plain, F.lit(r"([\p{L}\p{N}]+)"), F.lit(1)))).alias("words")).where(F.size("words") > 1)
    at = F.filter(F.sequence(F.lit(0), F.size("words") - 2), lambda i: F.get("words", i).isin(starts)
                  & F.concat_ws(" ", F.get("words", i), F.get("words", i + 1)).isin(pairs))
    found = split.select("id", "path", "words", F.explode(F.array(at)).alias("at")).where(F.size("at") > 0)
    longest = max(len(words) for _, words, _ in passages)
    # Around each pair only the words that a passage can reach are kept.
    near = found.select("id", "path", F.explode(F.transform("at", lambda i: F.struct(
        i.alias("at"), F.concat_ws(" ", F.get("words", i), F.get("words", i + 1)).alias("pair"),
        F.greatest(i - longest, F.lit(0)).alias("low"),
        F.slice("words", F.greatest(i - longest, F.lit(0)) + 1, 2 * longest).alias("around")))).alias("hit")).select("id", "path", "hit.*")
    start = F.greatest(F.col("at") - F.col("place"), F.lit(0))
    passage = near.join(F.broadcast(known), "pair").select(
        "id", "path", "licence", "known", "own", "phrases", start.alias("start"),
        F.explode(F.array(F.slice("around", start - F.col("low") + 1, F.size("known")))).alias("passage"))
    spoken = F.concat(F.lit(" "), F.array_join("passage", " "), F.lit(" "))
    cosine = _dot("passage", "known", rarity, unseen) / F.sqrt(F.col("own") * _dot("passage", "passage", rarity, unseen))
    close = stored(passage.where(F.forall("phrases", lambda p: F.contains(spoken, F.concat(F.lit(" "), p, F.lit(" ")))))
                   .withColumn("cosine", F.round(cosine, 9)).where(F.col("cosine") >= similarity)
                   .select("id", "path", "licence", "cosine", "start", F.size("passage").alias("length")), "licence_passages")
    word = F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("word")
    closest = F.filter("all", lambda x: x["cosine"] == F.array_max(F.transform("all", lambda y: y["cosine"])))
    own = stored(close.select("id", "path", "licence", "cosine", word).groupBy("id", "path", "word")
                 .agg(F.collect_set(F.struct("licence", "cosine")).alias("all"))
                 .select("id", "path", "word", F.explode(closest).alias("best")).groupBy("id", "path", "best.licence")
                 .agg(F.count_distinct("word").alias("words"), F.max("best.cosine").alias("similarity"))
                 .groupBy("id", "path").agg(F.min_by(F.struct("licence", "similarity"), F.struct(-F.col("words"), "licence")).alias("best"))
                 .select("id", "path", "best.*"), "licences")

    folder = F.regexp_replace("path", "/[^/]*$", "")
    votes = own.where("path IS NOT NULL").groupBy(folder.alias("folder"), F.col("path").rlike(LICENCE_FILE).alias("file"),
                                                   "licence").count()
    held = files.where(F.col(path_col).isNotNull()).groupBy(F.regexp_replace(path_col, "/[^/]*$", "").alias("folder")).agg(
        F.count("*").alias("files"))
    declared = votes.join(held, "folder").where("file OR 2 * count > files").groupBy("folder").agg(
        F.min_by(F.struct("licence", F.when(F.col("file"), "licence_file").otherwise("directory").alias("origin")),
                 F.struct(~F.col("file"), -F.col("count"), "licence")).alias("found"))
    folders = held.select(F.col("folder").alias("at"))
    parts = F.split("at", "/")
    above = folders.select("at", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("folder"))
    nearest = stored(above.join(declared, "folder").groupBy("at")
                     .agg(F.max_by("found", F.length("folder")).alias("found")), "licence_folders")

    wanted = files.select(F.col(id_col).alias("file_id"), F.regexp_replace(path_col, "/[^/]*$", "").alias("in"))
    best = own.groupBy("id").agg(F.max_by(F.struct("licence", "similarity"), F.struct("similarity", "licence")).alias("own"))
    return (wanted.join(best, F.col("file_id") == F.col("id"), "left").join(nearest, F.col("in") == F.col("at"), "left")
            .select(F.col("file_id").alias(id_col), F.coalesce("own.licence", "found.licence").alias("licence"),
                    F.when(F.col("own").isNotNull(), "header").otherwise(F.col("found.origin")).alias("origin"),
                    F.col("own.similarity").alias("similarity")))

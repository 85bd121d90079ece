"""Language, toxicity, URL and licence decisions on small rows; held-out accuracy on the corpus."""

import os
import re

from wardtally.llm import decontaminate, language, licences, queries, toxicity, urls


def test_held_out_accuracy(spark):
    location = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, location).where("held_out").join(docs, "doc_id").where("lang IS NOT NULL")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    labels = spark.read.parquet(f"{location}/labels.parquet")
    judged = queries.toxicity_scores(spark, location).where("held_out").join(labels, "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in judged.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] >= 0.85 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) <= 0.02 * counts[0, 0]


def test_language_without_letters_or_prototypes(documents):
    docs = documents([(1, None), (2, ""), (3, "12 34!"), (4, "some words")])
    assert {(r.lang_pred, r.score) for r in language.identify_language(docs, {}).collect()} == {("und", 0.0)}
    assert language.learn_prototypes(docs) == {}


def test_rare_languages_are_learnt_from_a_bounded_draw(spark, prose):
    rows = [(i, prose(i, 20), "frequent") for i in range(200)] + [(1000 + i, prose(i, 20), f"rare{i}") for i in range(10)]
    learnt = language.learn_prototypes(spark.createDataFrame(rows, "doc_id long, text string, lang string"), rows=5)
    assert set(learnt) == {lang for _, _, lang in rows}


def test_toxic_words_with_letters_put_in_between(spark, documents, prose):
    # Made-up insults for the test.
    rows = [(i, prose(i, 40) + (" what a blorgon you are" if i % 4 == 0 else "")) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    machine = toxicity.learn_toxic_words(documents(rows), labels)
    test = documents([(1, "such a blorgon"), (2, "such a b.l.o.r.g.o.n"), (3, "such a blorxgon"), (4, prose(999, 50)), (5, None), (6, ""),
                      (7, "such a blor gon!"), (8, "such a blo*rgon")] * 2)
    got = sorted((r.doc_id, r.predicted) for r in toxicity.score_toxicity(test, machine).collect())
    assert got == sorted([(1, 1), (2, 1), (3, 1), (4, 0), (5, 0), (6, 0), (7, 1), (8, 1)] * 2)
    assert toxicity.score_toxicity(documents([]), machine).count() == 0
    assert toxicity.learn_toxic_words(documents([]), labels).score(["blorgon"]).tolist() == [0.0]
    assert (machine.margins(["blorgon", "blorxgon", "blworgon"]) > 0).all()
    assert (machine.margins(["such", "torork8", "ventures"]) < 0).all()
    none = toxicity.learn_toxic_words(documents(rows), labels.where("toxic = 0"))
    assert {r.score for r in toxicity.score_toxicity(test, none).collect()} == {0.0}


def test_held_out_insults_in_disguise(spark):
    """Of the held-out toxic documents, four in five are found with a letter or a blank in every insult."""
    location = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{location}/{name}.parquet") for name in ("documents", "labels"))
    held_out = language.fold("doc_id", 5) == 0
    machine = toxicity.learn_toxic_words(docs, labels.where(~held_out))
    texts = [r.text for r in docs.join(labels.where(held_out & (labels["toxic"] == 1)), "doc_id").collect()]
    halved = [re.sub(r"\w+", lambda m: m[0][:3] + " " + m[0][3:] if m[0].lower() in machine.typical else m[0], t) for t in texts]
    for disguised in (list(map(machine.disguised, texts)), halved):
        assert (machine.score(disguised) >= 0.5).mean() >= 0.8


def test_url_rules(spark):
    rows = [(1, "https://A.Example.ORG/es/1?x=/en/1"), (2, "http://example.org/en/12"), (3, "http://notexample.org/es/"),
            (4, "x.com/fr/1"), (5, None), (6, "https://b.com/fr/#a"), (7, "https://com/de/"), (8, "https://b.org"), (9, "https://net/a?b")]
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert {i: r.rule for i, r in got.items()} == {1: "example.org/es/", 2: "example.org/en/1", 3: "org/", 4: None, 5: None,
                                                   6: "com/fr/", 7: "com/de/", 8: None, 9: None}
    assert (got[1].host, got[1].path, got[1].verdict) == ("a.example.org", "/es/1", "block")
    assert (got[5].host, got[5].path, got[8].path, got[9].path) == ("", "", "", "/a")
    assert {r.verdict for r in got.values()} == {"allow", "block"}


def test_licences_are_inherited_from_the_nearest_directory(spark):
    rows = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/x", "text"), (3, "a/c/LICENSE", "Licensed under the Apache License, Version 2.0."),
            (4, "a/c/d/y", None), (5, "a/c/z", "code\nThis work is licensed under the GNU General Public License, version 3."),
            (6, "e/f", "no word of it"), (7, None, "text")]
    found = licences.scan_licences(spark.createDataFrame(rows, "page_id long, path string, html string"))
    assert {r.page_id: (r.licence, r.origin) for r in found.collect()} == {
        1: ("MIT", "header"), 2: ("MIT", "licence_file"), 3: ("Apache-2.0", "header"), 4: ("Apache-2.0", "licence_file"),
        5: ("GPL-3.0", "header"), 6: (None, None), 7: (None, None)}


def test_directories_pass_on_only_what_most_files_name(spark):
    rows = [(i, f"few/{i}", "Released under the MIT License." if i == 0 else "text") for i in range(10)]
    rows += [(20 + i, f"most/{i}", "Released under the MIT License." if i < 6 else None) for i in range(10)] + [(40, "most/deep/er", "x")] * 2
    table = spark.createDataFrame([(*r, "a", 1) for r in rows], "page_id long, path string, html string, licence string, id int")
    found = sorted(tuple(r)[:3] for r in licences.scan_licences(table).na.fill("-").collect())
    assert found == sorted([(i, "MIT", "header") if i == 0 else (i, "-", "-") for i in range(10)]
                           + [(20 + i, "MIT", "header" if i < 6 else "directory") for i in range(10)] + [(40, "MIT", "directory")] * 2)
    assert licences.scan_licences(table.limit(0)).count() == 0


def test_licences_in_long_lines_and_by_their_text(spark):
    mit = ("Copyright (c) 2020 Someone. Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
           "and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without "
           "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software")
    gnu = ("# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as "
           "published\n# by the Free Software Foundation; either version {} of the License, or\n# (at your option) any later version.")
    texts = {
        mit: "MIT",
        "<p>About us, our team, contact, press and jobs. All examples on this site are released under the <b>MIT</b> License</p>": "MIT",
        "/* Copyright 2019 Someone. Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 */": "Apache-2.0",
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted": "BSD-2-Clause",
        gnu.format(2): "GPL-2.0", gnu.format(3): "GPL-3.0", "Text is licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "Licensed under CC BY 4.0": "CC-BY-4.0", "<!-- SPDX-License-Identifier: MPL-2.0 -->": "MPL-2.0",
        "Released under the Sunshine License.": None, "Researchers at the MIT Media Lab released it under the sun.": None,
        "Wir kommen mit der Bahn und mit dem Rad": None}
    rows = [(i, None, text) for i, text in enumerate(texts)]
    found = licences.scan_licences(spark.createDataFrame(rows, "page_id long, path string, html string"))
    assert {r.page_id: r.licence for r in found.collect()} == dict(enumerate(texts.values()))


def test_contamination_finds_exact_and_edited_items(spark, documents, prose):
    items = spark.createDataFrame([(i, prose(f"item{i}", 40)) for i in range(5)] + [(8, None), (9, "too short")], "item_id long, text string")
    edited = prose("item2", 40).split()
    edited[20] = "changed"
    rows = [(1, f"{prose(1, 60)} {prose('item1', 40).upper()}\n{prose(2, 30)}"), (2, prose(3, 9) + " " + " ".join(edited)),
            (3, prose(4, 200)), (4, None), (5, "a b"), (6, " ".join(prose("item3", 40).split()[:20]))]
    got = {(r.doc_id, r.item_id): r for r in decontaminate.find_contamination(documents(rows), items).collect()}
    assert set(got) == {(1, 1), (2, 2)}
    assert got[1, 1].similarity == 1 and got[1, 1].distance == 0 and got[1, 1].first_word == 60
    assert 0.8 <= got[2, 2].similarity < 1


def test_contamination_where_items_share_a_preamble(spark, documents, prose):
    own = {i: prose(f"own{i}", 64) for i in range(200)}
    items = spark.createDataFrame([(i, f"{prose('preamble', 55)} {text}") for i, text in own.items()], "item_id long, text string")
    rows = [(i, f"{prose(i, 60)} {own[i]} {prose(-i - 1, 10)}") for i in range(40)] + [(900, f"{prose(900, 60)} {prose('preamble', 55)}")]
    found = decontaminate.find_contamination(documents(rows), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(40)}
    assert all(0.8 <= r.similarity < 1 and r.first_word == 5 for r in found)

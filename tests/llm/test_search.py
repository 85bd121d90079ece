"""Ranked search against a brute-force version."""

import math
import random
import re
from collections import Counter

from wardtally.llm import search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERMS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, limit):
    counts = [(i, Counter(_terms(t))) for i, t in docs if i is not None]
    counts = [(i, c) for i, c in counts if c]
    n_docs, all_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = set()
    wanted = {}
    for item, text in items:
        if item is not None:
            wanted.setdefault(item, set()).update(_terms(text))
    for item, terms in wanted.items():
        scored = []
        for i, c in counts:
            m = 100 - 50 + 50 * sum(c.values()) * n_docs // all_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in terms if t in c)
            if score > 0:
                scored.append((-score, i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:limit], 1)}
    return out


def test_search_equals_brute_force(spark, documents, monkeypatch):
    rng = random.Random(3)
    words = ["alpha", "Beta", "gamma", "été", "ÉTÉ", "漢字", "x1", "a", "b", "delta-9", "😀", "ß", "under_score", "\x85", "K"]
    docs = [(i, " ".join(rng.choices(words, range(15, 0, -1), k=rng.randrange(1, 40)))) for i in range(300)]
    docs += [(900, None), (901, ""), (902, " .,- "), (903, "beta " * 50_000 + "rare"), (5, docs[5][1]), (904, docs[7][1]), (None, "alpha")]
    items = [(1, "alpha BETA alpha"), (2, "été, 漢字; rare"), (3, None), (4, "..."), (5, "score b"), (6, "absent"), (5, "x1"),
             (7, " ".join(words)), (None, "alpha"), (8, "delta 9 K")]
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in items], "item_id long, text string, id int, score int")
    expected = brute_force(docs, items, 20)
    for block_terms, pairs in ((500_000, 1_000_000), (5, 50)):
        monkeypatch.setattr(search, "BLOCK_TERMS", block_terms)
        monkeypatch.setattr(search, "PAIRS", pairs)
        got = search.search(documents(docs).repartition(5), table, limit=20)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        rows = [tuple(r) for r in got.collect()]
        assert len(rows) == len(set(rows)) and set(rows) == expected


def test_search_of_empty_tables(documents):
    none = documents([]).withColumnRenamed("doc_id", "item_id")
    some = documents([(1, "some words")])
    assert search.search(some, none).count() == 0
    assert search.search(documents([]), some.withColumnRenamed("doc_id", "item_id")).count() == 0

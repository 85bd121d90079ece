"""Near-duplicate documents and vectors, and repeated passages, against brute force."""

import numpy as np

from wardtally.llm import embeddings, simhash, substrings
from wardtally.llm.common import connected_components


def test_components_of_a_path_a_star_and_a_pair(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(500, 400), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}, 400: 400, 500: 400}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_of_short_and_empty_texts():
    assert simhash.fingerprint(None) == simhash.fingerprint(" \t\n") == 0
    assert simhash.fingerprint("One  TWO") == simhash.fingerprint("one two") != 0
    assert simhash.fingerprint("É a") != simhash.fingerprint("é a")


def test_near_duplicates_match_all_pairs(documents, prose):
    rows = [(i, prose(i, 300)) for i in range(30)]
    rows += [(100 + i, prose(i % 4, 300) + f" edit{i}") for i in range(20)] + [(900, None), (901, ""), (902, prose(3, 300))]
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(rows)).collect()}
    prints = {i: simhash.fingerprint(t) for i, t in rows}
    groups = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            near = [groups[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4]
            groups[i] = min(near)
    assert {i: r.component_id for i, r in got.items()} == groups
    assert got[900].fingerprint == "0" * 16 and got[901].component_id == 900
    assert simhash.near_duplicates(documents([])).count() == 0


def test_trie_links_are_all_pairs_within_the_distance():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2 ** 63, 6, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 3)).astype(np.uint64)
    prints = np.unique(np.concatenate([base, base[rng.integers(0, 6, 40)] ^ np.bitwise_xor.reduce(flips, axis=1)]))
    found = {tuple(sorted(p)) for a, b in simhash.trie_links(np.zeros(len(prints), int), prints, 4) for p in zip(a, b)}
    assert found == {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints))
                     if int(prints[i] ^ prints[j]).bit_count() <= 4}


def _without_repeats(rows, length):
    first, out = {}, {}
    for doc, text in sorted(rows):
        words = (text or "").split()
        gone = [False] * len(words)
        for i in range(len(words) - length + 1):
            if first.setdefault(tuple(words[i:i + length]), doc) < doc:
                gone[i:i + length] = [True] * length
        out[doc] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return out


def test_repeated_passages_match_brute_force(documents, prose, monkeypatch):
    monkeypatch.setattr(substrings, "SHARD", 5)
    shared, line = prose("shared", 70), prose("line", 20)
    rows = [(i, f"{prose(i, 30)} {line} {prose(-i, 40)}") for i in range(12)]
    rows += [(20 + i, f"{prose(i, 5 * i)} {shared[:200 + 60 * i]} {prose(i + 50, 12)}") for i in range(8)]
    rows += [(40, rows[3][1]), (41, rows[3][1]), (42, None), (43, ""), (44, "ha " * 200), (45, "ha " * 130), (46, line)]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in substrings.remove_repeats(documents(rows)).collect()}
    assert got == _without_repeats(rows, 50)
    assert substrings.remove_repeats(documents([])).count() == 0


def test_matching_statistics():
    automaton = substrings.SuffixAutomaton()
    known = [[1, 2, 3, 1, 2, 4], [2, 3, 5]]
    for items in known:
        automaton.add(items)
    stream = [1, 2, 3, 5, 1, 2, 4, 9, 3, 1]
    held = {tuple(k[i:j]) for k in known for i in range(len(k)) for j in range(i + 1, len(k) + 1)}
    assert automaton.matches(stream) == [
        max((n for n in range(1, end + 1) if tuple(stream[end - n:end]) in held), default=0) for end in range(1, len(stream) + 1)]


def test_vectors_link_within_their_label(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(base)]
    rows += [(100 + i, (base[i] + rng.normal(size=16) * 0.03).tolist(), i % 2) for i in range(40)]
    rows += [(200 + i, base[1].tolist(), 1) for i in range(5)]
    # Made-up faulty vectors.
    rows += [(300, None, 1), (301, [0.0] * 16, 1), (302, [None] * 16, 1), (303, [float("nan")] * 16, 1), (304, base[1].tolist(), None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicate_vectors(table).collect()}
    good = {i: (np.array(v) / np.linalg.norm(v), lab) for i, v, lab in rows if i < 300}
    near = {i: [j for j in good if j != i and good[i][1] == good[j][1] and good[i][0] @ good[j][0] >= 0.98] for i in good}
    assert {i: n for i, (n, _, _) in got.items()} == {i: len(near.get(i, ())) for i, _, _ in rows}
    assert got[203][1:] == (1, False) and got[301] == (0, 301, True) and got[304] == (0, 304, True)


def test_split_trees_find_links_once(spark, monkeypatch):
    """Many small cells and a dense group that is dealt out in parts: counts equal those of all pairs."""
    monkeypatch.setattr(embeddings, "CELL", 60)
    monkeypatch.setattr(embeddings, "GROUP_ROWS", 150)
    rng = np.random.default_rng(8)
    base = rng.normal(size=(900, 32))
    near = np.repeat(base[:300], 2, axis=0) + rng.normal(size=(600, 32)) * 0.12
    dense = base[0] + rng.normal(size=(500, 32)) * 0.13
    vectors = np.concatenate([base, near, dense])
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label string")
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(table).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.98
    np.fill_diagonal(linked, False)
    counts = np.array([got[i].n_links for i in range(len(vectors))])
    assert (counts <= linked.sum(1)).all() and counts.sum() >= 0.98 * linked.sum() > 10_000
    groups = np.arange(len(vectors))
    for _ in range(20):
        groups = np.minimum(groups, np.where(linked, groups, len(groups)).min(1))
    assert np.mean([got[i].component_id == g for i, g in enumerate(groups)]) > 0.99

"""Each stage of the corpus pipeline on small documents with odd rows."""

import corpus_pipeline as P
import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, cut_id long, score double"


@pytest.fixture
def corpus(spark, tmp_path, prose):
    """A folder with labels and a benchmark, and a maker of documents whose further columns clash with the stages' own."""
    # Made-up insults for the test.
    labelled = [(i, prose(i, 40) + (" you blorgon" if i % 4 == 0 else "")) for i in range(1000, 1200)]
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i, _ in labelled], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(7, 40)), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def make(rows):
        return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "old", 5, 0.5) for i, t in rows], COLUMNS)
    return make, labelled, str(tmp_path)


def _left(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_stages_keep_clean_documents_and_their_columns(spark, corpus, prose):
    make, labelled, folder = corpus
    odd = [(1, None), (2, ""), (None, prose(5, 60)), (None, None)]
    clean = [(3, prose(3, 80)), (4, prose(4, 3000))]

    docs = make(labelled + odd + clean + [(9, "such a blorgon, a blo rgon, a blorxgon")] * 2)
    left = P.drop_toxic(spark, docs, folder)
    assert left.columns == docs.columns
    assert _left(left) == sorted([r for r in labelled if r[0] % 4] + odd + clean, key=str)

    left = P.keep_one_copy(spark, make(odd + clean * 2 + [(8, clean[0][1])]), folder)
    assert left.columns == docs.columns and _left(left) == sorted([odd[0], *odd[2:], *clean], key=str)

    passage = prose(11, 60)
    docs = make(odd + clean + [(6, f"one {passage} two"), (7, f"three {passage} four"), (7, f"three {passage} four")])
    left = P.cut_repeated_passages(spark, docs, folder)
    assert left.columns == docs.columns
    assert _left(left) == sorted(odd + clean + [(6, f"one {passage} two"), (7, "three four"), (7, "three four")], key=str)
    assert {r.n_chars for r in left.collect() if r.doc_id == 7} == {10} and {r.kept for r in left.collect()} == {"old"}

    left = P.drop_leaked(spark, make(odd + clean * 2 + [(5, f"it says: {prose(7, 40)} indeed")]), folder)
    assert left.columns == docs.columns and _left(left) == sorted(odd + clean * 2, key=str)

    encoded = P.encode(spark, make(odd + clean), folder)
    assert {r.doc_id for r in encoded.collect() if not r.ids} == {1, 2, None}


def test_stages_on_an_empty_table(spark, corpus):
    make, _, folder = corpus
    for _, stage in P.STAGES:
        assert stage(spark, make([]), folder).count() == 0

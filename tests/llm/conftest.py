import pytest

WORDS = [f"{a}{b}" for a in ("sol", "mar", "ven", "tor", "lum", "pra", "dig", "fen") for b in ("a", "in", "est", "ork", "ula", "ide")]


@pytest.fixture
def documents(spark):
    """Make a documents table of (doc_id, text) rows, with further columns that clash with the operators' own."""
    def make(rows):
        rows = [(i, t, None, "s", 0, "x", 1.5) for i, t in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id int, node string, score double")
    return make


@pytest.fixture
def prose():
    """Text of ``n`` made-up words, the same for the same seed."""
    import random

    def write(seed, n):
        rng = random.Random(seed)
        return " ".join(rng.choice(WORDS) + str(rng.randrange(90)) for _ in range(n))
    return write

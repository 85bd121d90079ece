"""BPE ids, decoded texts and prefix counts against the tokenizers library."""

import os

import pytest
from tokenizers import Tokenizer

from wardtally.llm import bpe, token_counts
from wardtally.llm.vocabulary import read_vocabulary, vocabulary

TEXTS = [None, "", " ", "Plain words, twice: words!", "ΑΣ Σ İstanbul", "a <|endoftext|>b<|endoftext|", "I'll don'T 'S", "\x1c a\x85b",
         "é é ﬁ 한국어 क्षि", "ab" * 700, "12345 ½", "😀😀 !!!", "x" * 65]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_encoding_equals_the_library(documents, library):
    rows = list(enumerate(TEXTS * 2))
    got = {r.doc_id: (r.ids, r.decoded) for r in bpe.encode_documents(documents(rows)).collect()}
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (ids, library.decode(ids, skip_special_tokens=False)), text
    assert bpe.encode_documents(documents([])).count() == 0


def test_very_long_words_equal_the_library(documents, library):
    """Words too long to share their length with others, made up from few and from many letters."""
    import random
    rng = random.Random(4)
    texts = ["".join(rng.choices(letters, k=n)) for letters, n in (("ab", 1025), ("theiransoz", 40_000), ("a", 5000), ("éß漢x", 3000))]
    got = {r.doc_id: r.ids for r in bpe.encode_documents(documents(enumerate(texts))).collect()}
    assert got == {i: library.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts)}


def test_counts_and_prefixes_equal_the_library(documents, library):
    got = {r.doc_id: r for r in token_counts.count_tokens(documents(enumerate(TEXTS)), limit=4, prefixes=True).collect()}
    for i, text in enumerate(TEXTS):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((text or "").encode()), n > 4)
    assert got[3].words_within == 4 and got[3].n_tokens > 4
    counter = token_counts.PrefixCounter(vocabulary(read_vocabulary()))
    word = "unbelievablenesses"
    assert counter.prefixes(word) == [len(library.encode(word[:n], add_special_tokens=False).ids) for n in range(1, len(word) + 1)]


def test_count_at_every_prefix_equals_the_library(documents, library):
    """Odd texts made up for the test: contractions cut in two, special tokens cut short, composed letters."""
    texts = [*TEXTS, "we're; they'll 've ''re", "end!<|endoftext|><|startoftext|> x", "ok <|endoftext", "don't\n\n  'llama'"]
    got = {r.doc_id: r.prefix_tokens for r in token_counts.count_tokens(documents(enumerate(texts)), prefixes=True).collect()}
    for i, text in enumerate(texts):
        plain = library.normalizer.normalize_str(text or "") if text and "\n" not in text else text or ""
        assert got[i] == [len(library.encode(plain[:n], add_special_tokens=False).ids) for n in range(1, len(plain) + 1)], text


def test_words_share_the_work_on_their_beginnings():
    """A new word costs only the bytes after a known beginning, also when it stands in other punctuation."""
    counter = token_counts.PrefixCounter(vocabulary(read_vocabulary()))
    done = []
    extended = counter._extended
    counter._extended = lambda more, *begun: done.append(more) or extended(more, *begun)
    counter.after_characters("unbelievable, unbelievably (unbelievable)")
    assert [d for d in done if len(d) > 1] == ["unbeli", "evable", "evably"]

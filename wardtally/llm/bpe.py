"""BPE encoding and decoding of whole documents with segment trees over pair ranks."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.llm.vocabulary import WORD_END, Vocabulary, read_vocabulary, vocabulary

NONE = np.int64(1) << 62
# Words of more symbols are encoded one by one, since they share their length with few others.
LONG = 1024
# Words whose tokens a worker remembers, and characters of text that it encodes at once.
REMEMBERED = 250_000
CHARS = 1_000_000


class Encoder:
    """Encodes many words at once; each word has its own segment tree."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        ids = vocab.ids
        pairs = np.array([[ids[a], ids[b], ids[a + b]] for a, b in vocab.merges], np.int64).reshape(-1, 3)
        key = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(key, kind="stable")
        self.keys, self.ranks, self.made = np.append(key[order], NONE), order, pairs[:, 2]
        self.slots: dict[str, int] = {}
        self.tokens: list[bytes] = []
        self.texts: list[str] = []

    def _leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pair, then its place, as one number; NONE where the pair never merges."""
        key = left << 32 | right
        found = np.searchsorted(self.keys, key)
        known = (self.keys[found] == key) & (left >= 0) & (right >= 0)
        return np.where(known, np.append(self.ranks, 0)[found] << 32 | at, NONE)

    def _merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge each row's symbols until no pair is left; -1 marks what is empty.

        The leaves of a row's tree hold the ranks of its adjacent pairs, so
        the root names the leftmost pair of the lowest rank.  A merge changes
        three leaves and the nodes above them.
        """
        rows, width = symbols.shape
        place = np.arange(width)
        following = np.concatenate([symbols[:, 1:], np.full((rows, 1), -1)], axis=1)
        tree = np.full((rows, 2 * width), NONE)
        tree[:, width:] = self._leaf(symbols, following, place[None, :])
        size = width
        while size > 1:
            tree[:, size // 2:size] = tree[:, size:2 * size].reshape(rows, size // 2, 2).min(2)
            size //= 2
        after = np.tile(np.append(place[1:], -1), (rows, 1))
        before = np.tile(place - 1, (rows, 1))
        row = np.arange(rows)
        while len(row := row[tree[row, 1] < NONE]):
            root = tree[row, 1]
            at = root & 0xFFFFFFFF
            gone = after[row, at]
            symbols[row, at] = self.made[root >> 32]
            symbols[row, gone] = -1
            last = after[row, gone]
            after[row, at] = last
            inner = last >= 0
            before[row[inner], last[inner]] = at[inner]
            first = before[row, at]
            new = symbols[row, at]
            right = np.where(inner, symbols[row, last], -1)
            left = np.where(first >= 0, symbols[row, first], -1)
            tree[row, width + gone] = NONE
            tree[row, width + at] = self._leaf(new, right, at)
            led = first >= 0
            tree[row[led], width + first[led]] = self._leaf(left, new, first)[led]
            nodes = [width + gone, width + at, np.where(led, width + first, width + at)]
            while width > 1 and nodes[0][0] > 1:
                nodes = [n >> 1 for n in nodes]
                for n in nodes:
                    tree[row, n] = np.minimum(tree[row, 2 * n], tree[row, 2 * n + 1])
        return symbols

    @cached_property
    def _by_pair(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Rank of each pair, and the token it merges into."""
        keys = self.keys[:-1]
        return dict(reversed(list(zip(zip((keys >> 32).tolist(), (keys & 0xFFFFFFFF).tolist()),
                                      zip(self.ranks.tolist(), self.made[self.ranks].tolist())))))

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The same as ``_merge`` for one word, with one tree of plain numbers."""
        count, merged, none = len(symbols), self._by_pair, int(NONE)
        width = 1 << (count - 1).bit_length()
        after, before = [*range(1, count), -1], list(range(-1, count - 1))

        def leaf(at: int) -> int:
            pair = merged.get((symbols[at], symbols[after[at]])) if after[at] >= 0 else None
            return pair[0] << 32 | at if pair else none

        def update(at: int, value: int) -> None:
            node = width + at
            while node and tree[node] != value:
                tree[node] = value
                node >>= 1
                value = min(tree[2 * node], tree[2 * node + 1])

        tree = [none] * width + [leaf(i) for i in range(count)] + [none] * (width - count)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < none:
            at = tree[1] & 0xFFFFFFFF
            gone = after[at]
            symbols[at] = merged[symbols[at], symbols[gone]][1]
            after[at] = after[gone]
            if after[at] >= 0:
                before[after[at]] = at
            update(gone, none)
            update(at, leaf(at))
            if before[at] >= 0:
                update(before[at], leaf(before[at]))
        kept, at = [], 0
        while at >= 0:
            kept.append(symbols[at])
            at = after[at]
        return kept

    def learn(self, words: Iterable[str]) -> None:
        """Encode the words that are not remembered yet."""
        ids, special = self.vocab.ids, self.vocab.special
        by_width: dict[int, list[tuple[str, list[int]]]] = {}
        for word in words:
            if word in self.slots:
                continue
            if word in special:
                self._keep(word, np.array([special[word]]))
                continue
            text = self.vocab.symbols(word)
            start = [ids[c] for c in text[:-1]] + [ids[text[-1] + WORD_END]]
            if len(start) > LONG:
                self._keep(word, np.array(self._merge_long(start)))
                continue
            by_width.setdefault(1 << (len(start) - 1).bit_length(), []).append((word, start))
        for width, group in by_width.items():
            step = max(1, 400_000 // width)
            for i in range(0, len(group), step):
                part = group[i:i + step]
                symbols = np.full((len(part), width), -1)
                for row, (_, start) in enumerate(part):
                    symbols[row, :len(start)] = start
                done = self._merge(symbols)
                kept = done >= 0
                for (word, _), tokens in zip(part, np.split(done[kept], np.cumsum(kept.sum(1))[:-1])):
                    self._keep(word, tokens)

    def _keep(self, word: str, tokens: np.ndarray) -> None:
        self.slots[word] = len(self.tokens)
        self.tokens.append(tokens.astype(np.int32).tobytes())
        self.texts.append(self.decode(tokens.tolist()))

    def decode(self, tokens: Iterable[int]) -> str:
        """Tokens of the ids, joined by blanks, as the file names no decoder of its own."""
        return " ".join(map(self.vocab.tokens.__getitem__, tokens))

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[str]]:
        """Ids and decoded text of each text."""
        split = [self.vocab.words(t) for t in texts]
        if len(self.slots) > REMEMBERED:
            self.slots, self.tokens, self.texts = {}, [], []
        self.learn(set().union(*split))
        slots = [list(map(self.slots.__getitem__, words)) for words in split]
        return ([np.frombuffer(b"".join([self.tokens[s] for s in x]), np.int32) for x in slots],
                [" ".join([self.texts[s] for s in x]) for x in slots])


@lru_cache(maxsize=2)
def encoder(content: bytes) -> Encoder:
    return Encoder(vocabulary(content))


def text_parts(texts: list[str | None], chars: int = CHARS):
    """Ranges of ``texts`` with about ``chars`` characters each; one text is never cut."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     tokenizer: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to.

    Returns ``id_col``, ``ids`` (array of int) and ``decoded``.  No special
    token is added, those that a text spells out are kept, and nothing is cut
    off or padded.  Null texts count as empty and give no ids and an empty
    text; repeated rows are returned again.
    """
    content = read_vocabulary(tokenizer)

    def encode(batches):
        work = encoder(content)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in text_parts(texts):
                ids, decoded = work.encode(texts[start:end])
                offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))), pa.array(decoded)],
                    ["id", "ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(encode, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col))

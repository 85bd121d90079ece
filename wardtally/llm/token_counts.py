"""Token counts of documents at every prefix, by dynamic programming over words."""

from __future__ import annotations

from array import array
from functools import lru_cache
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.llm.bpe import text_parts
from wardtally.llm.vocabulary import WORD_END, Vocabulary, read_vocabulary, vocabulary

# Words and token pairs that a worker remembers.
REMEMBERED = 500_000
# Longest text between two spaces, in characters, that is remembered.
LONGEST = 40
# Length of the beginnings, in bytes, on which words share the work, and how many are remembered.
SHARED = 6
BEGINNINGS = 100_000
# Steps of a space.
SPACE = bytes(4)


def _packed_steps(counts: list[int], word: bool = True) -> bytes:
    """Differences of the counts as 32-bit numbers, doubled; an odd one marks the end of a word."""
    doubled = [2 * n for n in counts]
    doubled[-1] += word
    return array("i", map(sub, doubled, [0, *doubled])).tobytes()


class _Steps(dict):
    """By how many tokens each further character of a word, or of a blank, changes the count; packed."""

    def __init__(self, counter: PrefixCounter):
        self.counter = counter

    def __missing__(self, piece: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        self[piece] = _packed_steps(self.counter.by_character(piece), piece[0] not in self.counter.vocab.blanks)
        return self[piece]


class _JoinedSteps(dict):
    """Steps of texts between two spaces, such as a word with its comma."""

    def __init__(self, counter: PrefixCounter):
        self.counter = counter

    def __missing__(self, text: str) -> bytes:
        packed = b"".join([self.counter.steps[p] for p in self.counter.vocab.pieces(text)])
        if len(text) <= LONGEST:
            if len(self) > REMEMBERED:
                self.clear()
            self[text] = packed
        return packed


class _Neighbours(dict):
    """Whether encoding the text of two tokens gives these two tokens again; any token may begin a word."""

    def __init__(self, vocab: Vocabulary):
        self.rank = {pair: i for i, pair in enumerate(vocab.merges)}

    def __missing__(self, pair: tuple[str, str]) -> bool:
        left, right = pair
        if len(self) > REMEMBERED:
            self.clear()
        self[pair] = not left or self._apart(left, right)
        return self[pair]

    def _apart(self, left: str, right: str) -> bool:
        parts = [*left, *right.removesuffix(WORD_END)]
        if right.endswith(WORD_END):
            parts[-1] += WORD_END
        rank, none = self.rank, len(self.rank)
        while len(parts) > 2:
            ranks = [rank.get(p, none) for p in zip(parts, parts[1:])]
            low = min(ranks)
            if low == none:
                break
            at = ranks.index(low)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts == [left, right] and (left, right) not in rank


class _Endings(dict):
    """Tokens that a text ends with, longest first, with their lengths: those within words, and those that end one."""

    def __init__(self, vocab: Vocabulary):
        self.ids = vocab.ids

    def __missing__(self, text: str) -> tuple[list[tuple[str, int]], list[tuple[str, int]]]:
        ends = [(text[i:], len(text) - i) for i in range(len(text))]
        self[text] = ([e for e in ends if e[0] in self.ids],
                      [(t + WORD_END, n) for t, n in ends if t + WORD_END in self.ids])
        return self[text]


class PrefixCounter:
    """Exact token counts of all prefixes of a word.

    The encoding of a prefix is that of a shorter prefix and one more token,
    where the last two tokens stand side by side also when encoded together.
    So each prefix needs only the last token and the count of shorter ones.
    The tokens it may end with follow from its longest ending that begins a token.
    """

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.beginnings = {t[:n] for t in (t.removesuffix(WORD_END) for t in vocab.ids) for n in range(len(t) + 1)}
        self.endings = _Endings(vocab)
        self.side_by_side = _Neighbours(vocab)
        self.begun: dict[str, tuple[str, list[str], list[int], list[int]]] = {}
        self.steps = _Steps(self)
        self.joined = _JoinedSteps(self)

    def _extended(self, more: str, ending: str, last: list[str], count: list[int],
                  closed: list[int]) -> tuple[str, list[str], list[int], list[int]]:
        """Go on with a word by the bytes ``more``.

        ``ending`` is the longest ending so far that begins a token, ``last``
        and ``count`` hold the last token and the count of each prefix within
        the word, ``closed`` its count as a whole word.
        """
        beginnings, endings, side_by_side = self.beginnings, self.endings, self.side_by_side
        last, count, closed = last.copy(), count.copy(), closed.copy()
        for byte in more:
            ending += byte
            while ending not in beginnings:
                ending = ending[1:]
            within, final = endings[ending]
            for token, size in final:
                if side_by_side[last[-size], token]:
                    closed.append(count[-size] + 1)
                    break
            for token, size in within:
                if side_by_side[last[-size], token]:
                    count.append(count[-size] + 1)
                    last.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks a byte")
        return ending, last, count, closed

    def prefixes(self, word: str) -> list[int]:
        """Tokens of each prefix of the word's bytes, the first byte's first; each prefix ends as a word does.

        Words that begin alike share the work on their beginnings.
        """
        text = self.vocab.symbols(word)
        start = text[:SHARED]
        begun = self.begun.get(start)
        if begun is None:
            if len(self.begun) > BEGINNINGS:
                self.begun.clear()
            begun = self.begun[start] = self._extended(start, "", [""], [0], [])
        return self._extended(text[SHARED:], *begun)[3]

    def _tokens(self, text: str) -> int:
        return sum(self.prefixes(w)[-1] for w in self.vocab.words(text))

    def by_character(self, piece: str) -> list[int]:
        """Tokens of the first character of a word or blank, of the first two, and so on."""
        if piece[0] in self.vocab.blanks:
            return [0] * len(piece)
        if piece[0] == "'" and len(piece) == 3 and piece[1].isalpha():
            # "'re" is one word, but "'r" is two.
            return [self._tokens(piece[:n]) for n in (1, 2, 3)]
        counts = self.prefixes(piece)
        if piece.isascii():
            return counts
        return [counts[end - 1] for end in accumulate(len(c.encode("utf-8", "replace")) for c in piece)]

    def _within_special(self, before: str, special: str) -> bytes:
        """Steps of a special token, whose beginnings are plain text and may go on from the word before."""
        counts = [self._tokens(before + special[:n]) - self._tokens(before) for n in range(1, len(special))] + [1]
        return _packed_steps(counts)

    def after_characters(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the normalised text up to each character, and up to the end of each word."""
        steps, packed, before = self.joined, [], ""
        for i, part in enumerate(parts := self.vocab.parts(text)):
            if i % 2:
                packed.append(self._within_special(before, part))
            else:
                # No word holds a space.
                packed.append(SPACE.join([steps[t] for t in part.split(" ")]))
                before = self.vocab.pieces(part)[-1] if part and len(parts) > 1 else ""
        found = np.frombuffer(b"".join(packed), np.int32)
        counts = np.cumsum(found >> 1, dtype=np.int32)
        return counts, counts[(found & 1).astype(bool)]


@lru_cache(maxsize=2)
def counter(content: bytes) -> PrefixCounter:
    return PrefixCounter(vocabulary(content))


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = 2048,
                 tokenizer: str | None = None, prefixes: bool = False) -> DataFrame:
    """Tokens of every whole document, and how much of it a token budget holds.

    Returns ``id_col``, ``n_bytes``, ``n_tokens``, ``over_limit`` (more than
    ``limit`` tokens) and ``words_within`` (whole words that fit into
    ``limit``).  With ``prefixes`` also ``prefix_tokens``: the tokens of the
    first character of the text, of the first two, and so on, from which any
    other budget or cut is answered without encoding again.  Characters are
    those of the text as the tokenizer normalises it (composed, lower case).
    Null texts count as empty; repeated rows are returned again.
    """
    content = read_vocabulary(tokenizer)

    def count(batches):
        work = counter(content)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in text_parts(texts):
                counts, sums = zip(*[work.after_characters(t) for t in texts[start:end]])
                columns = [batch.column(0).slice(start, end - start), batch.column(2).slice(start, end - start),
                           pa.array([int(s[-1]) if len(s) else 0 for s in sums], pa.int64()),
                           pa.array([int(np.searchsorted(s, limit, "right")) for s in sums], pa.int64())]
                names = ["id", "n_bytes", "n_tokens", "words_within"]
                if prefixes:
                    ends = np.cumsum([0, *map(len, counts)], dtype=np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(counts))))
                    names.append("prefix_tokens")
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes")).mapInArrow(
        count, f"id {kind}, n_bytes long, n_tokens long, words_within long" + ", prefix_tokens array<int>" * prefixes)
    return found.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"),
                        *found.columns[3:])

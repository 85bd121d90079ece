"""Vocabulary files of word-wise BPE tokenizers and the split of a text into words."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import regex

WORD_END = "</w>"


def read_vocabulary(path: str | None = None) -> bytes:
    """Content of a tokenizer file; by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names.

    It is read once where the job is planned and sent to the tasks, since
    executors may not have the file.  Its size does not depend on the corpus.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        return file.read()


class Vocabulary:
    """Token ids, merges in order of rank and the word pattern of one tokenizer file."""

    def __init__(self, content: bytes):
        data = json.loads(content)
        self.ids: dict[str, int] = data["model"]["vocab"]
        self.merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in data["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        split = data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")
        self._words = regex.compile(split).findall
        self._pieces = regex.compile(rf"{split}|\p{{White_Space}}+").findall
        self.blanks = set(regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x3001)))))
        self._special = regex.compile(f"({'|'.join(map(regex.escape, self.special))})") if self.special else None
        # Printable bytes stand for themselves, the others for the characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self._bytes = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}

    def parts(self, text: str | None) -> list[str]:
        """The normalised text, cut at the special tokens that it spells out: these are every second part."""
        text = text or ""
        spelt = self._special and any(t in text for t in self.special)
        # Each capital is lowered by itself, also a sigma at the end of a word.
        return [part if i % 2 else unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                for i, part in enumerate(self._special.split(text) if spelt else [text])]

    def _split(self, text: str | None, find: Callable[[str], list[str]]) -> list[str]:
        first, *others = self.parts(text)
        found = find(first)
        for special, plain in zip(others[::2], others[1::2]):
            found += [special, *find(plain)]
        return found

    def words(self, text: str | None) -> list[str]:
        """Words of ``text`` in order; special tokens that it spells out are words of their own."""
        return self._split(text, self._words)

    def pieces(self, plain: str) -> list[str]:
        """Words of a normalised text without special tokens and the blanks between them, which together are all of it."""
        return self._pieces(plain)

    def symbols(self, word: str) -> str:
        """The word's UTF-8 bytes, one character each."""
        return "".join(map(self._bytes.__getitem__, word.encode("utf-8", "replace")))


@lru_cache(maxsize=2)
def vocabulary(content: bytes) -> Vocabulary:
    return Vocabulary(content)

"""Toxic documents by a support vector machine on a gapped subsequence kernel of words."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.llm.common import stored

# Common subsequences have three letters; each letter that they span costs DECAY.
LENGTH = 3
DECAY = 0.7
# Longer words are judged in overlapping pieces of this length.
PIECE = 20
REMEMBERED = 200_000
_NO_LETTER = regex.compile(r"[^\p{L}\p{N}]+")
_WORD = regex.compile(r"[\p{L}\p{N}]+")
_SPACED = regex.compile(r"(?<!\S)[\p{L}\p{N}](?:[ ._*-][\p{L}\p{N}]){3,}(?!\S)")


def words(text: str | None, beginnings: frozenset[str] = frozenset()) -> set[str]:
    """Distinct lower-case words without their punctuation; letters spelt out one by one form a word too.

    A word out of ``beginnings`` is also read together with the one behind it.
    """
    text = (text or "").lower()
    spoken = text.split()
    parted = [a + b for a, b in zip(spoken, spoken[1:]) if a in beginnings] if beginnings else []
    found = {_NO_LETTER.sub("", w) for w in {*spoken, *parted, *_SPACED.findall(text)}}
    long = [w for w in found if len(w) > PIECE]
    found.difference_update(long)
    for word in long:
        found.update(word[i:i + PIECE] for i in range(0, len(word) - PIECE // 2, PIECE // 2))
    return {w for w in found if len(w) >= LENGTH}


def _by_length(texts: list[str], rows: int = 4000):
    """Places of texts of one length, and their code points, at most ``rows`` at a time."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    for size in np.unique(sizes):
        places = np.flatnonzero(sizes == size)
        for i in range(0, len(places), rows):
            part = places[i:i + rows]
            yield part, np.array([texts[k] for k in part], f"<U{size}").view(np.uint32).reshape(len(part), size)


def _own_kernel(texts: list[str]) -> np.ndarray:
    """Kernel of each text with itself, before it is normalised."""
    out = np.zeros(len(texts))
    for part, code in _by_length(texts):
        places = list(combinations(range(code.shape[1]), LENGTH))
        letters = [np.unique(code, return_inverse=True)[1].reshape(code.shape)[:, [p[i] for p in places]]
                   for i in range(LENGTH)]
        key = (letters[0] << 40) | (letters[1] << 20) | letters[2]
        weight = np.array([DECAY ** (p[-1] - p[0] + 1) for p in places])
        order = np.argsort(key, axis=1)
        key, weight = np.take_along_axis(key, order, 1), weight[order]
        first = np.ones(key.shape, bool)
        first[:, 1:] = key[:, 1:] != key[:, :-1]
        sums = np.add.reduceat(weight.ravel(), np.flatnonzero(first.ravel()))
        out[part] = np.add.reduceat(sums ** 2, np.concatenate(([0], np.cumsum(first.sum(1))[:-1])))
    return out


class Subsequences:
    """Weights of three-letter subsequences, for one or more columns of values."""

    def __init__(self, landmarks: list[str]):
        letters = [c for c, _ in Counter("".join(landmarks)).most_common(63)]
        self.letter = np.zeros(0x110000, np.int32)
        self.letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.table = np.zeros((1 << 18, len(landmarks)), np.float32)
        for column, (word, own) in enumerate(zip(landmarks, _own_kernel(landmarks))):
            code = self.letter[[ord(c) for c in word]]
            for i, j, k in combinations(range(len(word)), LENGTH):
                self.table[code[i] << 12 | code[j] << 6 | code[k], column] += DECAY ** (k - i + 1) / np.sqrt(own)
        self.table[[i for i in range(1 << 18) if not (i >> 12 and i >> 6 & 63 and i & 63)]] = 0

    def combined(self, weights: np.ndarray) -> Subsequences:
        """One column instead of all: the kernel is linear in the subsequences, so their weights add up."""
        one = object.__new__(Subsequences)
        one.letter, one.table = self.letter, (self.table @ weights.astype(np.float32))[:, None]
        return one

    def kernel(self, texts: list[str]) -> np.ndarray:
        """Normalised kernel of each text with each column.

        It counts common subsequences; one that stretches over more letters
        counts less, so letters put in between lower the value but keep it
        well above that of other words.
        """
        out = np.zeros((len(texts), self.table.shape[1]), np.float32)
        for part, code in _by_length(texts):
            letter, total = self.letter[code].T.copy(), np.zeros((len(part), self.table.shape[1]), np.float32)
            for i, j in combinations(range(len(letter)), 2):
                pair = letter[i] << 12 | letter[j] << 6
                for k in range(j + 1, len(letter)):
                    total += self.table[pair | letter[k]] * np.float32(DECAY ** (k - i + 1))
            out[part] = total
        return out / np.sqrt(_own_kernel(texts))[:, None].astype(np.float32)


@dataclass
class ToxicWords:
    """A linear machine on words, and how a document's worst words add up.

    ``typical`` are the words that it learnt as toxic, ``beginnings`` what a
    blank in one of them leaves in front.
    """

    subsequences: Subsequences | None = None
    bias: float = 0.0
    document: np.ndarray = field(default_factory=lambda: np.zeros(5))
    known: dict[str, float] = field(default_factory=dict)
    typical: frozenset[str] = frozenset()
    beginnings: frozenset[str] = frozenset()

    def disguised(self, text: str | None) -> str:
        """The text with a letter put into each typical word, the same for the same text."""
        rng = np.random.default_rng(xxhash.xxh32_intdigest(text or ""))

        def spread(match) -> str:
            word = match[0]
            if word.lower() not in self.typical:
                return word
            at = int(rng.integers(1, len(word)))
            return word[:at] + chr(97 + int(rng.integers(26))) + word[at:]

        return _WORD.sub(spread, text or "")

    def margins(self, texts: list[str]) -> np.ndarray:
        return self.subsequences.kernel(texts)[:, 0] + self.bias

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """Of each text: the toxic words' margins, the same by length, the largest one, how many words are toxic, and 1."""
        found = [words(t, self.beginnings) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        if new := list(set().union(*found).difference(self.known)):
            self.known.update(zip(new, np.clip(self.margins(new), 0, 2).tolist()))
        out = np.ones((len(texts), 5))
        for row, text in enumerate(found):
            hits = [h for w in text if (h := self.known[w])]
            full = sum(min(1.0, 2 * h) for h in hits)
            out[row, :4] = np.log1p(sum(hits)), sum(hits) / np.sqrt(len(text) + 10), max(hits, default=0), np.log1p(full)
        return out

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Chance between 0 and 1 that each text is toxic."""
        if self.subsequences is None:
            return np.zeros(len(texts))
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ self.document, -50, 50)))


def fit_words(toxic: list[str], harmless: list[str], weight: np.ndarray, landmarks: int) -> ToxicWords:
    """Squared-hinge machine on Nyström features of toxic and harmless words; ``weight`` is for the latter.

    Copies of the toxic words with a letter put in between teach it how much of a gap to forgive.
    """
    rng = np.random.default_rng(11)
    letters = sorted(set("".join(toxic)))
    spread = [w[:(at := int(rng.integers(1, len(w))))] + str(rng.choice(letters)) + w[at:] for w in toxic * 4]
    marks = toxic[:landmarks] + harmless[:max(0, landmarks // 4)]
    parts = Subsequences(marks)
    values, vectors = np.linalg.eigh(parts.kernel(marks).astype(float))
    root = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T
    examples = toxic + spread + harmless
    x = np.hstack([parts.kernel(examples) @ root, np.ones((len(examples), 1))])
    positives = len(toxic) + len(spread)
    sign = np.where(np.arange(len(x)) < positives, 1.0, -1.0)
    cost = np.concatenate([np.full(positives, 1000 / positives), 4000 * weight / max(weight.sum(), 1)])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        active = sign * (x @ w) < 1
        near, c = x[active], cost[active]
        step = np.linalg.solve(near.T @ (c[:, None] * near) + np.eye(len(w)) * 0.1, near.T @ (c * sign[active]))
        if np.allclose(step, w, atol=1e-7):
            break
        w = step
    return ToxicWords(parts.combined(root @ w[:-1]), float(w[-1]))


def fit_documents(evidence: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Logistic regression of the labels on the documents' evidence.

    Harmless documents count half as much again, as toxic ones come with a disguised copy.
    """
    w = np.zeros(evidence.shape[1])
    cost = np.where(label > 0, 1.0, 1.5)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(evidence @ w, -30, 30)))
        slope = evidence.T @ (cost * (label - p)) - 0.01 * w
        curve = evidence.T @ (evidence * (cost * p * (1 - p))[:, None]) + np.eye(len(w)) * 0.01
        w = w + np.linalg.solve(curve, slope)
    return w


def _signature(found: set[str]) -> int:
    """Equal for copies and, mostly, for near copies: the lowest hash among the words."""
    return min(map(xxhash.xxh32_intdigest, found), default=0)


def learn_toxic_words(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "toxic", rows: int = 20_000, landmarks: int = 64) -> ToxicWords:
    """Fit the machine on documents labelled 0 or 1.

    ``rows`` bounds the labelled documents learnt from (those with the lowest
    hash of their id).  Words that are far more frequent in toxic documents
    are the positive examples, words of harmless documents the negative ones;
    near copies count as one document.  Where one of the labels is missing or
    no word is typical of toxic documents, every score is 0.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("chosen")).agg(F.max(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("chosen"), "chosen").limit(rows))
    picked = stored(docs.join(F.broadcast(chosen), F.col(id_col) == F.col("chosen"))
                    .select("label", F.col(text_col).alias("text")), "labelled")

    def explode(batches):
        for batch in batches:
            marks, found = batch.column(0).to_pylist(), []
            for row, text in enumerate(batch.column(1).to_pylist()):
                own = words(text)
                copy = _signature(own)
                found += [(marks[row], copy, w) for w in own]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), types)],
                                                 ["label", "copy", "word"])

    types = [pa.int32(), pa.int64(), pa.string()]
    listed = stored(picked.mapInArrow(explode, "label int, copy long, word string").distinct(), "label_words")
    sizes = {r["label"]: r["n"] for r in listed.groupBy("label").agg(F.count_distinct("copy").alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicWords()
    seen = listed.groupBy("word").agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good"))
    bad, good = F.col("bad") / sizes[1], F.col("good") / sizes[0]
    share = (F.col("bad") + F.col("good")) / sum(sizes.values())
    surplus = (bad - good) / F.sqrt(share * (1 / sizes[1] + 1 / sizes[0]))
    toxic = (seen.where((bad > 5 * good) & (F.col("bad") >= max(3, 0.002 * sizes[1])) & (surplus > 5))
             .orderBy(F.desc(surplus), "word").limit(400).toPandas()["word"].tolist())
    if not toxic:
        return ToxicWords()
    harmless = seen.where((F.col("good") > 0) & ~F.col("word").isin(toxic))
    frequent = harmless.orderBy(F.desc("good"), "word").limit(5000)
    others = harmless.orderBy(F.xxhash64("word"), "word").limit(40_000)
    examples = frequent.union(others).distinct().toPandas().sort_values(["good", "word"], ascending=[False, True])
    machine = fit_words(toxic, examples["word"].tolist(), np.sqrt(examples["good"].to_numpy(float)), landmarks)

    machine.typical = frozenset(toxic)
    machine.beginnings = frozenset(w[:i] for w in toxic for i in range(1, len(w)))

    def weigh(batches):
        # Toxic documents also teach with a letter put into their insults.
        for batch in batches:
            rows = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            rows += [(1, machine.disguised(text)) for label, text in rows if label]
            values = machine.evidence([text for _, text in rows])
            yield pa.RecordBatch.from_arrays([pa.array([label for label, _ in rows], pa.int32()), pa.array(values.tolist())],
                                             ["label", "evidence"])

    judged = picked.mapInArrow(weigh, "label int, evidence array<double>").toPandas()
    machine.document = fit_documents(np.stack(judged["evidence"].tolist()), judged["label"].to_numpy(float))
    return machine


def score_toxicity(docs: DataFrame, machine: ToxicWords, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Toxicity of every whole document: ``id_col``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Null and empty texts score as texts without any toxic word, near 0;
    repeated rows are returned again.
    """
    def score(batches):
        for batch in batches:
            texts = batch.column(1)
            scores = [s for i in range(0, len(texts), 200) for s in machine.score(texts.slice(i, 200).to_pylist()).tolist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .mapInArrow(score, f"id {kind}, score double"))
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Passages that repeat earlier documents, found by suffix automata and removed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.llm.common import stored

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# Passages around one anchor up to which a task joins them in one automaton.
SHARD = 200


class SuffixAutomaton:
    """All substrings of the sequences added so far."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _shared(self, state: int, item: int) -> int:
        """The state of ``item`` after ``state``, split off where longer substrings lead there too."""
        target = self.next[state][item]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(item) == target:
            self.next[state][item] = copy
            state = self.link[state]
        return copy

    def add(self, items: list[int]) -> None:
        last = 0
        for item in items:
            if item in self.next[last]:
                last = self._shared(last, item)
                continue
            new = self._state(self.length[last] + 1, 0, {})
            while last >= 0 and item not in self.next[last]:
                self.next[last][item] = new
                last = self.link[last]
            if last >= 0:
                self.link[new] = self._shared(last, item)
            last = new

    def matches(self, items: list[int]) -> list[int]:
        """Matching statistics: at each place, the length of the longest known substring that ends there."""
        state = size = 0
        found = []
        for item in items:
            while state and item not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if item in self.next[state]:
                state, size = self.next[state][item], size + 1
            found.append(size)
        return found


def _hashes(text: str | None) -> np.ndarray:
    """Hash of each word; words end at ASCII white space."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _sums(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which the hash of any range of words follows, and the powers it takes."""
    scale = np.full(len(words) + 1, INVERSE, np.uint64)
    power = np.full(len(words) + 1, BASE, np.uint64)
    scale[0] = power[0] = 1
    scale, power = np.cumprod(scale), np.cumprod(power)
    return np.concatenate(([np.uint64(0)], np.cumsum(words * scale[:-1]))), power


def _range_hash(sums: np.ndarray, power: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    mixed = (sums[end] - sums[start]) * power[start]
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def passages(words: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows of ``length`` words with one anchor: anchor, content, start, windows.

    A window's anchor is the word sequence of a third of its length in it with
    the lowest hash, so equal windows have equal anchors wherever they stand.
    """
    count = len(words) - length + 1
    if count < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    size = max(1, length // 3)
    sums, power = _sums(words)
    at = np.arange(len(words) - size + 1)
    grams = _range_hash(sums, power, at, at + size)
    view = np.lib.stride_tricks.sliding_window_view(grams, length - size + 1)
    anchor = np.concatenate([view[i:i + 50_000].argmin(1) for i in range(0, count, 50_000)]) + np.arange(count)
    start = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    end = np.append(start[1:], count)
    content = _range_hash(sums, power, start, end + length - 1) ^ (end - start).astype(np.uint64)
    return grams[anchor[start]].view(np.int64), content.view(np.int64), start, end - start


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Every document without the passages of ``length`` words or more that a smaller id holds too.

    Returns ``id_col``, ``n_words``, ``n_removed`` and ``kept``, the words left,
    joined by blanks.  A word goes if any window of ``length`` words around it
    also stands in a document of smaller id; all windows are judged on the
    texts as given.  Null, empty and shorter texts lose nothing.  Rows with a
    null id are kept whole; rows that repeat an id are judged alike.

    The documents' windows are routed by their anchors, so that the texts that
    can match meet in one shard.  Passages that are equal throughout are
    settled by their first document.  Different ones around one anchor are
    read in the order of their ids, each against the suffix automaton of those
    before it.  An anchor with more than SHARD different passages stands in
    some frequent line; their windows are grouped one by one instead, which
    gives the same answer without bringing them all together.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def scan(batches):
        for batch in batches:
            ids, parts = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                parts.append(passages(_hashes(text), length))
                ids.append(np.full(len(parts[-1][0]), row))
            columns = [np.concatenate(x) for x in zip(*parts)] if parts else []
            if columns:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(ids).astype(np.int64)))]
                    + [pa.array(c.astype(t)) for c, t in zip(columns, (np.int64, np.int64, np.int32, np.int32))],
                    ["id", "anchor", "content", "start", "windows"])

    found = stored(source.where("id IS NOT NULL")
                   .mapInArrow(scan, f"id {kind}, anchor long, content long, start int, windows int"), "passages")
    # Most anchors stand in one document only; nothing that follows concerns them.
    several = stored(found.groupBy("anchor").agg(F.min("id").alias("from"), F.max("id").alias("to"))
                     .where("from < to").select("anchor"), "shared_anchors")
    found = stored(found.join(several, "anchor"), "shared_passages")
    texts = stored(found.groupBy("anchor", "content").agg(
        F.min("id").alias("first"), F.max("id").alias("last"), F.min_by("start", "id").alias("start"),
        F.first("windows").alias("windows")).withColumn("repeated", F.col("first") < F.col("last")), "passage_texts")
    varied = stored(texts.groupBy("anchor").agg(F.count("*").alias("texts")).where("texts > 1")
                    .select("anchor", (F.col("texts") > SHARD).alias("crowded")), "varied_anchors")
    cuts = (texts.join(varied, "anchor").groupBy(F.col("first").alias("doc"))
            .agg(F.collect_list(F.struct("anchor", "content", "start", "windows", "crowded")).alias("cuts")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, wanted in zip(batch["id"], batch["text"], batch["cuts"]):
                words = _hashes(text)
                sums, power = _sums(words)
                for c in wanted:
                    start, windows = c["start"], c["windows"]
                    if c["crowded"]:
                        at = np.arange(start, start + windows)
                        hashes = _range_hash(sums, power, at, at + length).view(np.int64)
                        rows.append((doc, c["anchor"], c["content"], hashes, None))
                    else:
                        part = words[start:start + windows + length - 1] >> np.uint64(33)
                        rows.append((doc, c["anchor"], c["content"], None, part.astype(np.int32)))
            yield pd.DataFrame(rows, columns=["first", "anchor", "content", "hashes", "words"])

    unique = source.where("id IS NOT NULL").join(cuts, F.col("id") == F.col("doc")).select("id", "text", "cuts")
    pieces = stored(unique.mapInPandas(
        cut, f"first {kind}, anchor long, content long, hashes array<long>, words array<int>"), "passage_words")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchor = known = doc = None
        waiting: list[list[int]] = []
        for batch in batches:
            rows = []
            for first, at, content, words in zip(batch["first"], batch["anchor"], batch["content"], batch["words"]):
                if at != anchor:
                    anchor, known, waiting = at, SuffixAutomaton(), []
                elif first != doc:
                    for items in waiting:
                        known.add(items)
                    waiting = []
                doc, items = first, words.tolist()
                waiting.append(items)
                hits = [i - length + 1 for i, size in enumerate(known.matches(items)) if size >= length]
                if hits:
                    rows.append((at, content, hits))
            yield pd.DataFrame(rows, columns=["anchor", "content", "hits"])

    by_automaton = (pieces.where("words IS NOT NULL").select("first", "anchor", "content", "words").repartition("anchor")
                    .sortWithinPartitions("anchor", "first")
                    .mapInPandas(compare, "anchor long, content long, hits array<int>"))
    single = pieces.where("hashes IS NOT NULL").select("first", "anchor", "content", F.posexplode("hashes").alias("at", "window"))
    owners = stored(single.groupBy("window").agg(F.min("first").alias("owner"), F.max("first").alias("other"))
                    .where("owner < other"), "window_owners")
    by_window = (single.join(owners, "window").where(F.col("first") > F.col("owner"))
                 .groupBy("anchor", "content").agg(F.collect_list("at").alias("hits")))
    partly = by_automaton.union(by_window).dropDuplicates(["anchor", "content"])
    settled = stored(texts.join(partly, ["anchor", "content"], "left").where("repeated OR hits IS NOT NULL")
                     .select("anchor", "content", "first", "hits"), "repeats")

    spans = (found.join(settled, ["anchor", "content"]).where("id > first OR hits IS NOT NULL")
             .groupBy(F.col("id").alias("doc")).agg(F.collect_list(F.struct(
                 "start", "windows", F.when(F.col("id") == F.col("first"), F.col("hits")).alias("hits"))).alias("spans")))

    def remove(batches):
        for batch in batches:
            totals, gone, kept = [], [], []
            for text, spans_ in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                edges = np.zeros(len(words) + 1, np.int32)
                for span in spans_ or ():
                    if span["hits"] is None:
                        edges[span["start"]] += 1
                        edges[span["start"] + span["windows"] + length - 1] -= 1
                    else:
                        at = span["start"] + np.array(span["hits"])
                        np.add.at(edges, at, 1)
                        np.add.at(edges, at + length, -1)
                stays = np.cumsum(edges[:-1]) == 0
                totals.append(len(words))
                gone.append(len(words) - int(stays.sum()))
                left = words if stays.all() else [w for w, s in zip(words, stays.tolist()) if s]
                kept.append(b" ".join(left).decode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64()), pa.array(gone, pa.int64()),
                                              pa.array(kept, pa.string())], ["id", "n_words", "n_removed", "kept"])

    return (source.join(stored(spans, "spans"), F.col("id") == F.col("doc"), "left").select("id", "text", "spans")
            .mapInArrow(remove, f"id {kind}, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col))

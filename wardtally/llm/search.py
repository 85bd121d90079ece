"""Ranked lexical search: an automaton of all query terms reads every document once."""

from __future__ import annotations

import math

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardtally.llm.common import stored

# Terms are runs of ASCII letters, digits and all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# UTF-8 bytes as the automaton sees them: capitals lowered, a blank for all that is in no term.
GUARDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
# Items are searched in blocks of about this many terms, which bounds what every task receives.
BLOCK_TERMS = 500_000
# Pairs of term and item that are added up at once.
PAIRS = 1_000_000


def _item_terms(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """``item`` and its distinct ``terms``; rows that share an id are one item."""
    lowered = F.translate(text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (items.where(F.col(item_col).isNotNull())
            .select(F.col(item_col).alias("item"), F.explode(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0))).alias("term"))
            .distinct().groupBy("item").agg(F.collect_list("term").alias("terms")))


def _scan(docs: DataFrame, terms: list[str]) -> DataFrame:
    """Length in terms of every document, and how often it holds each of ``terms`` (by position in the list)."""
    def count(batches):
        automaton = ahocorasick.Automaton()
        automaton.add_word("\0", 0)  # in no guarded text; an automaton without words cannot search
        for i, term in enumerate(terms):
            automaton.add_word(f" {term} ", i)
        automaton.make_automaton()
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch.column(1):
                guarded = (text.as_py() or "").encode().translate(GUARDED)
                lengths.append(len(guarded.split()))
                hits = np.fromiter((i for _, i in automaton.iter(f" {guarded.decode()} ")), np.int32)
                held, often = np.unique(hits, return_counts=True)
                found.append(held)
                times.append(often)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int64()))], ["id", "length", "found", "times"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(count, f"id {kind}, length long, found array<int>, times array<long>").where("length > 0")


def _best(items: np.ndarray, scores: np.ndarray, ids: np.ndarray, limit: int) -> np.ndarray:
    """Places of the ``limit`` highest scores of each item, equal scores by ascending id."""
    order = np.lexsort((ids, -scores, items))
    ranked = items[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < limit]


def _rank(scanned: DataFrame, item_ids: pa.Array, item_kind: str, starts: np.ndarray, members: np.ndarray, limit: int) -> DataFrame:
    """Highest-scoring documents of each item within every task.

    ``members[starts[t]:starts[t + 1]]`` are the items that hold term ``t``.
    """
    documents, terms_in_all = scanned.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(1))).first()
    frequency = np.zeros(len(starts) - 1, np.int64)
    for term, held_by in scanned.select(F.explode("found").alias("t")).groupBy("t").count().collect():
        frequency[term] = held_by
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(f) + 1))) for f in frequency], np.int64)
    spread = np.diff(starts)

    def score(batches):
        held = [np.empty(0, np.int64), np.empty(0, np.int64), None]
        floor = np.ones(len(item_ids), np.int64)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            norm = 50 + 50 * batch.column(1).to_numpy() * documents // terms_in_all
            row = np.repeat(np.arange(len(ids)), np.diff(batch.column(2).offsets))
            term, often = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy()
            value = weight[term] * (1_000_000_000 * often // (1000 * often + 20 * norm[row]))
            # Cut between documents, where enough pairs or cells have come together.
            work = np.cumsum(np.bincount(row, spread[term], len(ids)) + len(item_ids)) // PAIRS
            cuts = [0, *(np.flatnonzero(np.diff(work)) + 1), len(ids)]
            for first, last in zip(cuts, cuts[1:]):
                low, high = np.searchsorted(row, (first, last))
                times = spread[term[low:high]]
                ends = np.cumsum(times)
                pair = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[term[low:high]] - ends + times, times)
                total = np.zeros((last - first, len(item_ids)), np.int64)
                np.add.at(total, (np.repeat(row[low:high] - first, times), members[pair]), np.repeat(value[low:high], times))
                at, item = np.nonzero(total >= floor)
                new = [item, total[at, item], ids[first + at]]
                held = new if held[2] is None else [np.concatenate(pair) for pair in zip(held, new)]
                kept = _best(*held, limit)
                held = [column[kept] for column in held]
                full = np.bincount(held[0], minlength=len(item_ids)) >= limit
                lowest = np.full(len(item_ids), np.iinfo(np.int64).max)
                np.minimum.at(lowest, held[0], held[1])
                floor[full] = lowest[full]
        if held[2] is not None:
            yield pa.RecordBatch.from_arrays([item_ids.take(pa.array(held[0])), pa.array(held[2], id_type), pa.array(held[1])],
                                             ["item", "id", "score"])

    kind = scanned.schema["id"].dataType.simpleString()
    id_type = scanned.select("id").limit(0).toArrow().schema.field("id").type
    return scanned.mapInArrow(score, f"item {item_kind}, id {kind}, score long")


def search(docs: DataFrame, items: DataFrame, limit: int = 50, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``limit`` documents that match each item best: ``item_col``, ``rank`` from 1, ``id_col``, ``score``.

    A document's score sums, over the item's distinct terms, the term's rarity
    times its frequency in the document, damped and set against the document's
    length.  Only scores above 0 count; equal scores rank by ascending id.

    Rows without an id are left out on both sides.  Null texts and texts
    without a term match nothing.  Rows that share an item id are one item;
    documents that share an id are ranked one by one.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    terms = stored(_item_terms(items, item_col, item_text_col), "item_terms")
    blocks = 1 + (terms.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]) // BLOCK_TERMS
    item_kind = terms.schema["item"].dataType.simpleString()
    best = None
    for block in range(blocks):
        part = terms.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow().combine_chunks()
        lists = part.column("terms").combine_chunks()
        names, which = np.unique(lists.flatten().to_numpy(zero_copy_only=False).astype(object), return_inverse=True)
        owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets))
        order = np.argsort(which, kind="stable")
        starts = np.searchsorted(which[order], np.arange(len(names) + 1))
        ranked = _rank(stored(_scan(texts, names.tolist()), "scanned"), part.column("item").combine_chunks(), item_kind,
                       starts, owner[order], limit)
        best = ranked if best is None else best.union(ranked)
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", place).where(F.col("rank") <= limit).select(
        F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")

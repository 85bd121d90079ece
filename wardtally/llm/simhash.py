"""Near-duplicate documents by SimHash fingerprints joined through binary tries."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.llm.common import connected_components, merge_labels, stored, whole_groups

# A fingerprint is cut into this many blocks.  Fingerprints that differ in at
# most BLOCKS - 2 bits agree on at least two blocks, so the pairs of blocks
# name the shards in which they meet.
BLOCKS = 6
# Rows of one shard that a task joins at once; larger shards are dealt out in pairs of parts.
SHARD_ROWS = 20_000
# Node pairs expanded at once while two tries are walked.
FRONTIER = 100_000


def fingerprint(text: str | None, words: int = 4) -> int:
    """64-bit SimHash of the word shingles of ``text``; 0 where there is no word.

    A-Z are lower-cased, words end at ASCII white space, repeated shingles
    count again, and a text shorter than a shingle is one shingle.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    if len(parts) <= words:
        return xxhash.xxh64_intdigest(joined, 42)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], 42) for s, e in zip(starts[: 1 - words].tolist(), ends[words - 1:].tolist())],
                      np.uint64)
    ones = sum(np.unpackbits(hashes[i:i + 65536].byteswap().view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
               for i in range(0, len(hashes), 65536))
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def trie_links(group: np.ndarray, prints: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one group whose fingerprints differ in at most ``bits`` bits.

    Rows are sorted by group, then fingerprint, without repeats, so every trie
    node is a range of rows.  Each group's root is paired with itself; node
    pairs descend together, count the bits on which they part, and are dropped
    once these exceed ``bits``.  Pairs of single rows are compared at once.
    """
    n = len(prints)
    zeros: dict[int, np.ndarray] = {}

    def split(depth: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        if depth not in zeros:
            bit = (prints >> np.uint64(63 - depth)) & np.uint64(1)
            zeros[depth] = np.concatenate(([0], np.cumsum(bit == 0, dtype=np.int32)))
        return low + zeros[depth][high] - zeros[depth][low]

    starts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))) if n else np.zeros(0, np.int64)
    ends = np.append(starts[1:], n)
    many = ends - starts > 1
    starts, ends = starts[many], ends[many]
    todo = [(0, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while todo:
        depth, pairs = todo.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            todo += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a, b, c, d, apart = pairs
        single = (b - a == 1) & (d - c == 1)
        left, right = a[single], c[single]
        near = (left != right) & (np.bitwise_count(prints[left] ^ prints[right]) <= bits)
        if near.any():
            yield left[near], right[near]
        a, b, c, d, apart = pairs[:, ~single]
        if not len(a) or depth > 63:
            continue
        m, k = split(depth, a, b), split(depth, c, d)
        same = a == c
        grown = [np.stack([a, m, c, k, apart]), np.stack([m, b, k, d, apart]), np.stack([a, m, k, d, apart + 1]),
                 np.stack([m, b, c, k, apart + 1])[:, ~same]]
        pairs = np.concatenate(grown, axis=1)
        pairs = pairs[:, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= bits)]
        # A node paired with itself holds no pair once it is a single row.
        todo.append((depth + 1, pairs[:, (pairs[0] != pairs[2]) | (pairs[1] - pairs[0] > 1)]))


def _shards(bits: int) -> list[F.Column]:
    if not 0 <= bits <= BLOCKS - 2:
        raise ValueError(f"the distance must be between 0 and {BLOCKS - 2} bits")
    edges = [round(i * 64 / BLOCKS) for i in range(BLOCKS + 1)]
    masks = [sum(1 << b for b in range(edges[i], edges[i + 1])) for i in range(BLOCKS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return [F.xxhash64(F.lit(i * BLOCKS + j), F.col("print").bitwiseAND(F.lit(signed[i] | signed[j]).cast("long")))
            for i, j in combinations(range(BLOCKS), 2)]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                    bits: int = 4) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id reachable over fingerprints that differ in at most
    ``bits`` bits.  Null and empty texts have fingerprint zero and link like
    any other; repeated rows are returned again; an empty table gives none.

    Documents with the same fingerprint are one node, whatever their number.
    Nodes meet in shards named by two equal blocks of the fingerprint, and
    each shard is joined with itself as a binary trie.
    """
    def prints(batches):
        for batch in batches:
            values = [fingerprint(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))],
                                             ["id", "print"])

    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = stored(source.mapInArrow(prints, f"id {kind}, print long"), "fingerprints")
    nodes = stored(marked.where("id IS NOT NULL").groupBy("print").agg(F.min("id").alias("node")), "nodes")

    sharded = nodes.select("print", "node", F.explode(F.array(*_shards(bits))).alias("shard"))
    crowded = (sharded.groupBy("shard").count().where(F.col("count") > SHARD_ROWS)
               .select("shard", F.ceil(F.col("count") * 2 / SHARD_ROWS).alias("parts")))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("other")
    dealt = (sharded.join(crowded, "shard", "left").select("*", F.coalesce(part, F.lit(0)).alias("part"), other)
             .select(F.xxhash64("shard", F.least("part", "other"), F.greatest("part", "other")).alias("shard"),
                     "print", "node"))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, "shard"):
            value = frame["print"].to_numpy().view(np.uint64)
            order = np.lexsort((value, frame["shard"].to_numpy()))
            shard, value, node = frame["shard"].to_numpy()[order], value[order], frame["node"].to_numpy()[order]
            labels = np.arange(len(value))
            for left, right in trie_links(shard, value, bits):
                merge_labels(labels, left, right)
            moved = labels != np.arange(len(labels))
            yield pd.DataFrame({"a": node[moved], "b": node[labels[moved]]})

    found = (dealt.repartition("shard").sortWithinPartitions("shard")
             .mapInPandas(links, f"a {kind}, b {kind}"))
    groups = connected_components(found)
    placed = stored(nodes.join(groups, "node", "left")
                    .select("print", F.coalesce("component", "node").alias("component_id")), "groups")
    return marked.join(placed, "print", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")

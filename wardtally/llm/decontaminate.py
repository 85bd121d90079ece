"""Benchmark items that documents contain, word for word or nearly so."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardtally.llm.common import stored

WORDS = 5
# A benchmark of more shingles than this is joined by a shuffle instead of being sent to every task.
SENT_SHINGLES = 2_000_000


def _shingles(table: DataFrame, id_col: str, text_col: str, name: str) -> DataFrame:
    """``name`` and ``shingles``: a hash of the five lower-case words from each place on; null for shorter texts."""
    words = F.split(F.lower(text_col), r"\s+")
    return table.select(F.col(id_col).alias(name), words.alias("words")).select(name, F.when(
        F.size("words") >= WORDS, F.transform(F.sequence(F.lit(0), F.size("words") - WORDS), lambda i: F.xxhash64(
            *[F.get("words", i + k) for k in range(WORDS)]))).alias("shingles"))


def _fingerprint(shingles: str) -> Column:
    """64-bit SimHash: each bit as in more than half of the shingles."""
    def with_bit(so_far: Column, bit: Column) -> Column:
        ones = F.aggregate(shingles, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
        return F.shiftleft(so_far, 1).bitwiseOR(F.when(ones * 2 > F.size(shingles), 1).otherwise(0).cast("long"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), with_bit)


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """Each document with each benchmark item that one of its passages repeats.

    Returns ``id_col``, ``item_col``, ``first_word`` (where the closest passage
    starts), ``distance`` (bits between the fingerprints) and ``similarity``,
    the part of the item's five-word shingles, weighted by their rarity in the
    benchmark, that the passage holds.  Passages are as long as the item.
    Null texts and texts of less than five words match nothing; copies are
    reported one by one; repeated ids count as one document.

    Only documents that hold enough of an item's shingles anywhere can hold
    such a passage, so only those are compared, in the passages in which the item
    lines up with a shared shingle.
    """
    trimmed = benchmark.where(F.col(item_col).isNotNull()).select(
        item_col, F.regexp_replace(item_text_col, r"^\s+|\s+$", "").alias(item_text_col))
    items = stored(_shingles(trimmed, item_col, item_text_col, "item"), "items").where("shingles IS NOT NULL")
    items = items.dropDuplicates(["item"])
    each = items.select("item", F.posexplode("shingles").alias("offset", "shingle"))
    counted = each.groupBy("item", "shingle").agg(F.min("offset").alias("offset"), F.count("*").alias("times"))
    rarity = counted.groupBy("shingle").agg((1 + F.log(items.select("item").distinct().count() / F.count("*"))).alias("rarity"))
    parts = stored(counted.join(rarity, "shingle"), "item_shingles")
    sent = F.broadcast if parts.count() <= SENT_SHINGLES else (lambda table: table)
    sizes = parts.groupBy("item").agg(F.sum(F.col("times") * F.col("rarity")).alias("full"),
                                      F.sum("times").cast("int").alias("length"))

    source = _shingles(docs.where(F.col(id_col).isNotNull()), id_col, text_col, "doc")
    hits = source.select("doc", F.posexplode_outer("shingles").alias("at", "shingle")).join(sent(parts), "shingle")
    held = (hits.groupBy("doc", "item").agg(F.sum(F.col("times") * F.col("rarity")).alias("held"),
                                            F.collect_set(F.greatest(F.col("at") - F.col("offset"), F.lit(0))).alias("starts"))
            .join(sent(sizes), "item").where(F.col("held") >= F.col("full") * similarity - 1e-9))
    held = stored(held, "candidates")

    # Only the documents that can hold a passage are cut into shingles again.
    likely = docs.join(held.select(F.col("doc").alias("likely")).distinct(), F.col(id_col) == F.col("likely"), "left_semi")
    windows = stored(_shingles(likely, id_col, text_col, "doc").join(held, "doc").select("doc", "item", "full", "length", "shingles",
                                                     F.explode("starts").alias("start"))
                     .select("doc", "item", "full", "start", F.slice("shingles", F.col("start") + 1, F.col("length"))
                             .alias("shingles")).withColumn("print", _fingerprint("shingles")), "windows")
    # The distance is told, not a condition: fingerprints count all shingles alike, so passages that
    # hold the rare shingles of an item but not the common ones may differ from it in many bits.
    index = items.select("item", _fingerprint("shingles").alias("item_print"))
    bits = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print")))
    near = windows.join(sent(index), "item").groupBy("doc", "item", "start").agg(F.min(bits).alias("distance"))

    common = F.least("found", "times") * F.col("rarity")
    verified = (windows.select("doc", "item", "start", "full", F.explode("shingles").alias("shingle"))
                .groupBy("doc", "item", "start", "full", "shingle").agg(F.count("*").alias("found"))
                .join(sent(parts), ["item", "shingle"]).groupBy("doc", "item", "start", "full")
                .agg((F.sum(common) / F.col("full")).alias("similarity"))
                .where(F.col("similarity") >= similarity - 1e-9).join(near, ["doc", "item", "start"]))
    best = F.max_by(F.struct("start", "distance", "similarity"), F.struct("similarity", -F.col("start"))).alias("best")
    return verified.groupBy("doc", "item").agg(best).select(
        F.col("doc").alias(id_col), F.col("item").alias(item_col), F.col("best.start").alias("first_word"),
        F.col("best.distance").alias("distance"), F.least("best.similarity", F.lit(1.0)).alias("similarity"))

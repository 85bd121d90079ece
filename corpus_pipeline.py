"""Clean the document corpus in five stages and encode what is left for training.

Each stage takes ``(spark, docs, location)`` and sees only what the stage
before it kept.  ``location`` is the folder of the corpus tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.llm import bpe, decontaminate, simhash, substrings, toxicity
from wardtally.llm.common import stored


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the first column of ``rejected``; those without an id stay."""
    ids = stored(rejected.toDF("rejected_id").distinct(), "rejected")
    return docs.join(ids, docs["doc_id"] == ids["rejected_id"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop the documents that the machine learnt from the labels calls toxic.

    Null and empty texts stay, and so do all where the labels teach nothing.
    """
    machine = toxicity.learn_toxic_words(docs, spark.read.parquet(f"{location}/labels.parquet"))
    return _without(docs, toxicity.score_toxicity(docs, machine).where("predicted = 1").select("doc_id"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep the smallest id of each group of near-duplicates, and of rows that share an id one.

    Texts without a word are copies of each other.  Documents without an id
    are in no group and stay.
    """
    groups = simhash.near_duplicates(docs)
    kept = _without(docs, groups.where("doc_id <> component_id").select("doc_id"))
    repeated = stored(docs.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("repeated_id")).count().where("count > 1"), "repeated")
    if repeated.isEmpty():
        return kept
    same = kept["doc_id"] == repeated["repeated_id"]
    return kept.join(repeated, same, "left_anti").union(kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds; other texts stay as they are."""
    cut = substrings.remove_repeats(docs).where("n_removed > 0").select("doc_id", "kept").dropDuplicates(["doc_id"])
    cut = cut.select(F.col("doc_id").alias("cut_id"), F.struct("kept").alias("cut_text"))
    joined = docs.join(cut, docs["doc_id"] == cut["cut_id"], "left")
    left = cut["cut_text"]["kept"]
    changed = {"text": F.coalesce(left, docs["text"]), "n_chars": F.coalesce(F.length(left).cast("long"), docs["n_chars"])}
    return joined.select(*[changed.get(c, docs[c]).alias(c) for c in docs.columns])


def drop_leaked(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark; with an empty benchmark all stay."""
    leaks = decontaminate.find_contamination(docs, spark.read.parquet(f"{location}/benchmark.parquet"))
    return _without(docs, leaks.select("doc_id"))


def encode(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Token ids of each document left, and the text they decode to; null texts have no ids."""
    return bpe.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_copy),
    ("repeated passages", cut_repeated_passages),
    ("benchmark", drop_leaked),
    ("encoding", encode),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the documents; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, location), "stages")
    return docs

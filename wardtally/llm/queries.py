"""Ready-made jobs over the corpus tables; each takes ``(spark, location)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.llm import (bpe, decontaminate, embeddings, language, licences, main_text, search, simhash, substrings, token_counts,
                           toxicity, urls)


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Words that each document loses to earlier ones, and a digest of those it keeps."""
    left = substrings.remove_repeats(_table(spark, location, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document, learnt without the held-out fifth of the labels."""
    docs, labels = _table(spark, location, "documents"), _table(spark, location, "labels")
    held_out = language.fold("doc_id", 5) == 0
    machine = toxicity.learn_toxic_words(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, machine).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def simhash_groups(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, location, "documents"))


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.judge_urls(_table(spark, location, "pages"))


def page_licences(spark: SparkSession, location: str) -> DataFrame:
    """Licence of every page, its own or that of the nearest directory of its site."""
    pages = urls.with_parts(_table(spark, location, "pages"))
    path = F.when(F.col("host") != "", F.concat("host", F.regexp_replace("path", "/$", "")))
    return licences.scan_licences(pages.withColumn("path", path))


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the items they hold."""
    return decontaminate.find_contamination(_table(spark, location, "documents"), _table(spark, location, "benchmark"))


def document_token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Tokens of every document and of each of its prefixes, and whether a context of 2048 tokens holds it."""
    return token_counts.count_tokens(_table(spark, location, "documents"), prefixes=True)


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Language of every document, learnt without the held-out quarter of the documents."""
    docs = _table(spark, location, "documents")
    held_out = language.fold("doc_id", 4) == 2
    prototypes = language.learn_prototypes(docs.where(~held_out))
    return language.identify_language(docs, prototypes).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_encodings(spark: SparkSession, location: str) -> DataFrame:
    """Token count of every document and digests of its ids and of the text they decode to."""
    encoded = bpe.encode_documents(_table(spark, location, "documents"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_groups(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate links and groups of the embeddings."""
    return embeddings.near_duplicate_vectors(_table(spark, location, "embeddings"))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Main text of every page, without menus, adverts and other surroundings."""
    pages = _table(spark, location, "pages").select("page_id", F.struct("page_id", "url").alias("page"), "html")
    texts = main_text.extract_text(pages, id_col="page")
    return texts.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def ranked_documents(spark: SparkSession, location: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.search(_table(spark, location, "documents"), _table(spark, location, "benchmark"))

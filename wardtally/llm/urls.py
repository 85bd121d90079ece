"""Allow or block URLs by rules, and where none fits by boosted trees on lexical features."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (verdict, host, start of the path)
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
FEATURES = ("length", "depth", "digits", "entropy", "parameters", "host_length", "hyphens", "suffix_seen", "suffix_blocked")


def with_parts(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for a null URL or one without ``://``."""
    at = F.coalesce(F.instr(url_col, "://"), F.lit(0))
    rest = F.when(at > 0, F.substr(F.col(url_col), at + 3)).otherwise("")
    host = F.regexp_extract(rest, "^([^/?#]*)", 1)
    return (pages.withColumn("host", F.translate(host, ascii_uppercase, ascii_lowercase))
            .withColumn("path", F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)))


def rule_column(rules: Sequence[tuple[str, str, str]], value: int | None = None) -> Column:
    """The longest rule that fits ``host`` and ``path``, as text or its ``value`` (0: verdict); else null.

    A rule fits its host and all subdomains, where the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == rule[1]) | F.col("host").endswith("." + rule[1])) & F.col("path").startswith(rule[2])
        found = F.when(fits, F.lit(rule[1] + rule[2] if value is None else rule[value])).otherwise(found)
    return found


def _with_features(urls: DataFrame) -> DataFrame:
    """Lexical features of ``address``; ``suffix`` is the host's last two labels."""
    url, size = F.col("address"), F.greatest(F.length("address"), F.lit(1))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0),
                          lambda sum_, c: sum_ - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c) + 1e-12)))
    return urls.select(
        "*", F.length(url).cast("double").alias("length"),
        (F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit("")))).cast("double").alias("depth"),
        (F.length(F.regexp_replace(url, "[^0-9]", "")) / size).alias("digits"), entropy.alias("entropy"),
        F.length(F.regexp_replace(F.regexp_extract(url, r"\?([^#]*)", 1), "[^=]", "")).cast("double").alias("parameters"),
        F.length("host").cast("double").alias("host_length"),
        F.length(F.regexp_replace("host", "[^-]", "")).cast("double").alias("hyphens"),
        F.substring_index("host", ".", -2).alias("suffix"))


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: Sequence[tuple[str, str, str]] = RULES, rows: int = 20_000) -> DataFrame:
    """Verdict on every URL: ``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    URLs that a rule fits take its verdict and are the labelled examples of
    the trees, which judge the others.  ``rows`` bounds the examples (those
    with the lowest hash of their address); frequencies of host suffixes are
    taken over them all.  Null and malformed URLs are judged by their features
    too.  Where the rules label no URL, all are allowed; where they give one
    verdict only, that is the answer.
    """
    parted = with_parts(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("address")), "address")
    parted = parted.select("id", F.coalesce("address", F.lit("")).alias("address"), "host", "path",
                           rule_column(rules).alias("rule"), rule_column(rules, 0).alias("ruled"))
    labelled = parted.where("rule IS NOT NULL").withColumn("label", (F.col("ruled") == "block").cast("double"))
    counts = {r["ruled"]: r["count"] for r in labelled.groupBy("ruled").count().collect()}
    if len(counts) < 2:
        other = F.lit(next(iter(counts), "allow"))
        return parted.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("ruled", other).alias("verdict"))

    suffixes = (labelled.groupBy(F.substring_index("host", ".", -2).alias("suffix"))
                .agg(F.log1p(F.count("*")).alias("suffix_seen"),
                     ((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_blocked")))
    base = (counts["block"] + 1) / (sum(counts.values()) + 2)

    def prepared(urls: DataFrame) -> DataFrame:
        known = _with_features(urls).join(suffixes, "suffix", "left").na.fill({"suffix_seen": 0.0, "suffix_blocked": base})
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known)

    examples = labelled.orderBy(F.xxhash64("address"), "address", "id").limit(rows)
    trees = GBTClassifier(maxIter=10, maxDepth=4, maxBins=32, seed=5).fit(prepared(examples).select("label", "features"))
    judged = trees.transform(prepared(parted))
    learnt = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("ruled", learnt).alias("verdict"))

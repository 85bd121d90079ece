"""Data checks: receipt discounts, ownership ranges, repeated receptions, source keys and schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from ..functions.expressions import day
from ..schemas import TABLE_KEYS, TABLES
from ..sources.tables import Tables, table_path
from . import services

FAR_FUTURE = "9999-12-31"


def invoice_discount_reconciliation(t: Tables) -> DataFrame:
    """Per discounted service receipt: do the line shares add up to its discount?"""
    inv = (services.valid_service_invoices(t.invoices)
           .filter(F.col("discount").isNotNull() & (F.col("discount") != 0)))
    shares = services.with_invoice(
        t.services.filter(F.col("invoice_id").isNotNull()).select("invoice_id", "patient_amount"), t.invoices,
        row_id="invoice_id").withColumn("share", services.discount_share())
    per_invoice = shares.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("patient_amount").alias("line_patient_amount"),
        F.sum("share").alias("shared"))
    out = inv.join(per_invoice, "invoice_id", "left")
    shared = F.coalesce(F.col("shared"), F.lit(0.0))
    gap = F.col("discount").cast("double") - shared
    return out.select(
        "invoice_id", F.col("amount").cast("double").alias("amount"),
        F.col("discount").cast("double").alias("discount"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.col("line_patient_amount").cast("double").alias("line_patient_amount"),
        shared.alias("shared"), gap.alias("gap"), (F.abs(F.round(gap, 6)) <= 0.01).alias("balanced"))


def owner_interval_overlap_audit(owners: DataFrame) -> DataFrame:
    """Referrers whose hand-kept ownership ranges repeat or overlap.

    Overlaps are found with one sorted pass per referrer instead of pairing
    rows: sorted by start, a range overlaps an earlier one when the latest
    end seen so far reaches its start, and a later one when the next start
    falls within it.  Open ranges (NULL end) run forever.
    """
    key = ["referrer_code", "group_name"]
    counts = owners.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    distinct_rows = owners.distinct()
    end = F.coalesce(F.col("valid_to"), F.lit(FAR_FUTURE).cast("date"))
    ordered = Window.partitionBy(*key).orderBy("valid_from", F.col("valid_to").asc_nulls_last(),
                                                "referrer_name", "salesperson")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    flagged = (distinct_rows.withColumn("_end", end)
               .withColumn("_prev_end", F.max("_end").over(before))
               .withColumn("_next_start", F.lead("valid_from").over(ordered))
               .withColumn("_overlaps", F.coalesce(F.col("_prev_end") >= F.col("valid_from"), F.lit(False))
                           | F.coalesce(F.col("_next_start") <= F.col("_end"), F.lit(False))))
    per_key = flagged.groupBy(*key).agg(F.count(F.lit(1)).alias("distinct_rows"),
                                        F.sum(F.col("_overlaps").cast("long")).alias("overlapping"))
    joined = counts.join(per_key, [counts[k].eqNullSafe(per_key[k]) for k in key], "inner") \
        .select(*[counts[k] for k in key], "rows", "distinct_rows", "overlapping")
    return joined.filter((F.col("rows") != F.col("distinct_rows")) | (F.col("overlapping") > 0))


def same_day_reception_duplicates(receptions: DataFrame) -> DataFrame:
    """Visits received more than once on one day, with exact repeats told apart."""
    return (receptions.groupBy("visit_id", day("received_at").alias("reception_day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("reception_id").alias("distinct_receptions"),
                 F.countDistinct("reception_id", "received_at").alias("_distinct_rows"))
            .filter(F.col("rows") >= 2)
            .select("visit_id", "reception_day", "rows", "distinct_receptions",
                    (F.col("rows") - F.col("_distinct_rows")).alias("exact_repeats")))


def _key_audit(df: DataFrame, name: str) -> DataFrame:
    """Key statistics of a table, in rows that add up.

    Keys alone are counted first; whole rows are compared only where a key is
    missing or repeats.
    """
    keys = list(TABLE_KEYS[name])
    missing = F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False))
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    per_key = counted.agg(
        F.sum("n").alias("rows"), F.sum(F.when(missing, F.col("n"))).alias("null_keys"),
        F.count_if(~missing).alias("distinct_keys"), F.lit(0).cast("bigint").alias("repeated_rows"))
    repeated = counted.filter(~missing & (F.col("n") > 1)).select(*keys)
    doubtful = df.filter(missing).unionByName(df.join(repeated, keys, "left_semi").select(*df.columns))
    same = doubtful.groupBy(*df.columns).agg((F.count(F.lit(1)) - 1).alias("again")).agg(F.sum("again").alias("again"))
    zero = F.lit(0).cast("bigint")
    return per_key.unionByName(same.select(zero.alias("rows"), zero.alias("null_keys"), zero.alias("distinct_keys"),
                                           F.col("again").alias("repeated_rows"))).withColumn("table_name", F.lit(name))


def source_key_audit(t: Tables) -> DataFrame:
    """Row counts, NULL keys, repeated keys and exact repeated rows of every source table."""
    parts = [_key_audit(t[name], name) for name in TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rows, nulls, distinct, again = (F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
                                    for c in ("rows", "null_keys", "distinct_keys", "repeated_rows"))
    return out.groupBy("table_name").agg(rows.alias("rows"), nulls.alias("null_keys"),
                                         (rows - nulls - distinct).alias("repeated_keys"), again.alias("repeated_rows"))


SCHEMA_CHECK_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("column_name", StringType()),
    StructField("declared_type", StringType()), StructField("found_type", StringType()),
    StructField("matches", BooleanType())])


def source_schema_check(spark: SparkSession, location: str) -> DataFrame:
    """Declared against stored column types of each source table (schema metadata only)."""
    rows = []
    for name, declared in TABLES.items():
        found = {f.name: f.dataType.simpleString()
                 for f in spark.read.parquet(table_path(location, name)).schema.fields}
        for f in declared.fields:
            want = f.dataType.simpleString()
            got = found.get(f.name)
            rows.append((name, f.name, want, got, got == want))
        for col_name, got in found.items():
            if col_name not in declared.fieldNames():
                rows.append((name, col_name, None, got, False))
    return spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)



def referrer_owner_gaps(owners: DataFrame) -> DataFrame:
    """Uncovered day ranges between the ownership ranges of each referrer.

    Per (referrer_code, group_name), ranges are sorted by start; a gap opens
    when a range starts after the latest end seen so far plus one day.  Ledger
    lines admitted inside a gap carry no salesperson.  One sorted pass per
    referrer, no pairing of rows.  Rows with a NULL code are skipped (they
    never match a line).
    """
    key = ["referrer_code", "group_name"]
    end = F.coalesce(F.col("valid_to"), F.lit(FAR_FUTURE).cast("date"))
    w = Window.partitionBy(*key).orderBy("valid_from", F.col("valid_to").asc_nulls_last())
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    ranged = (owners.filter(F.col("referrer_code").isNotNull()).select(*key, "valid_from", "valid_to").distinct()
              .withColumn("_covered_to", F.max(end).over(before)))
    gaps = ranged.filter(F.col("_covered_to").isNotNull()
                         & (F.col("valid_from") > F.date_add(F.col("_covered_to"), 1)))
    return gaps.select(*key, F.date_add(F.col("_covered_to"), 1).alias("gap_from"),
                       F.date_sub(F.col("valid_from"), 1).alias("gap_to"),
                       (F.datediff(F.col("valid_from"), F.col("_covered_to")) - 1).cast("int").alias("gap_days"))

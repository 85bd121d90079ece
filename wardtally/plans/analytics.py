"""Management views over the reports: revenue by day, month, salesperson, specialty, service."""

from __future__ import annotations

import datetime as _dt
import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import labels as L
from ..functions.expressions import date_lit, day, first_of_month
from ..operators.joins import join_semi
from ..session import checkpoint_dir
from ..sources.tables import Tables
from . import approval, ledger, medicines


def _exact(c: str) -> Column:
    """Sum at a fixed scale, which does not depend on the order of the rows."""
    return F.sum(F.col(c).cast("decimal(30,12)"))


def _sum(c: str) -> Column:
    return _exact(c).cast("double").alias(c)


def daily_revenue_by_category(t: Tables, start: _dt.date, end: _dt.date) -> DataFrame:
    """Ledger lines and money per service day, care type, category and reception type."""
    return (ledger.revenue_ledger(t, start, end)
            .groupBy("service_date", "care_type", "category", "reception_type")
            .agg(F.count(F.lit(1)).alias("lines"), _sum("revenue"), _sum("insurer_pay"), _sum("patient_pay")))


def monthly_revenue_by_salesperson(t: Tables, start: _dt.date, end: _dt.date) -> DataFrame:
    """Commission basis: ledger lines, visits and revenue per admission month and salesperson."""
    return (ledger.revenue_ledger(t, start, end)
            .groupBy(first_of_month("admission_date").alias("month"), "salesperson")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("visit_id").alias("visits"), _sum("revenue")))


def commission_statement(t: Tables, start: _dt.date, end: _dt.date) -> DataFrame:
    """Ledger revenue, and the part already paid, per month, salesperson and referrer group, with subtotals.

    All levels come from one pass over the ledger.  ``level`` tells a subtotal
    from a real NULL, such as revenue that no salesperson is credited with.
    """
    rows = ledger.revenue_ledger(t, start, end).withColumns({
        "month": first_of_month("admission_date"),
        "paid_revenue": F.when(F.col("paid_state") == L.PAID, F.col("revenue"))})
    keys = ["month", "salesperson", "referrer_group"]
    levels = {0: "group", 1: "salesperson", 3: "month", 7: "total"}  # by the keys that a level leaves out, as bits
    level = F.create_map(*[F.lit(v) for pair in levels.items() for v in pair])[F.grouping_id().cast("int")]
    money = [F.coalesce(_exact(c), F.lit(0)).cast("double").alias(c) for c in ("revenue", "paid_revenue")]
    return (rows.groupingSets([keys, keys[:2], keys[:1], []], *keys)
            .agg(level.alias("level"), F.count(F.lit(1)).alias("lines"), F.countDistinct("visit_id").alias("visits"), *money)
            .filter(F.col("lines") > 0).select("level", *keys, "lines", "visits", "revenue", "paid_revenue"))


def medicines_dispensed_together(t: Tables, min_support: float = 0.005, min_confidence: float = 0.2) -> DataFrame:
    """Rules "who gets these items gets that one too", from the baskets of cashiered bills.

    A set of items counts if at least ``min_support`` of all baskets hold it.
    """
    bills = medicines.cashiered_medicine_bills(t.medicine_bills).select("bill_id")
    baskets = (join_semi(t.medicines.filter(F.col("quantity") > 0), bills, "bill_id")
               .groupBy("bill_id").agg(F.collect_set("item_id").alias("items")).select("items"))
    checkpoint_dir(t.spark)
    baskets = baskets.checkpoint()
    n = baskets.count()
    # Half a basket below the exact bound, so that rounding cannot lose a set that just reaches it.
    least = max(1, math.ceil(Decimal(str(min_support)) * n))
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(n, 1)), minConfidence=min_confidence).fit(baskets)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("items"), F.col("consequent")[0].alias("further_item"),
        F.round(F.col("support") * n).cast("long").alias("bills"), "confidence", "lift")


def monthly_revenue_by_specialty(t: Tables, start: _dt.date, end: _dt.date) -> DataFrame:
    return (ledger.revenue_ledger(t, start, end)
            .groupBy(first_of_month("admission_date").alias("month"), "specialty", "category")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("visit_id").alias("visits"), _sum("revenue")))


def revenue_by_referrer_group_month(t: Tables, start: _dt.date, end: _dt.date) -> DataFrame:
    """Per admission month and printed referrer group label (walk-in spellings stay apart)."""
    return (ledger.revenue_ledger(t, start, end)
            .groupBy(first_of_month("admission_date").alias("month"), "referrer_group")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("patient_code").alias("patients"),
                 _sum("revenue")))


def top_services_by_revenue_month(t: Tables, start: _dt.date, end: _dt.date, k: int = 10) -> DataFrame:
    """The ``k`` procedures with the highest ledger revenue in each admission month.

    Procedures are first summed per month and code, so the ranking window
    sees one row per code; ties go to the smaller code.
    """
    per_code = (ledger.revenue_ledger(t, start, end)
                .filter((F.col("category") == L.PROCEDURE) & F.col("item_code").isNotNull())
                .groupBy(first_of_month("admission_date").alias("month"), "item_code")
                .agg(_exact("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines")))
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc_nulls_last(), F.col("item_code").asc())
    return (per_code.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int").alias("rank"), "item_code",
                    F.col("revenue").cast("double").alias("revenue"), "lines"))


def pending_approval_backlog(t: Tables, as_of: _dt.date) -> DataFrame:
    """Revenue still waiting for approval, by admission month, care type and category, with its age."""
    lines = approval.approval_lines_exact(t).filter(
        F.col("approval_date").isNull() & (F.col("admission_date") <= date_lit(as_of)))
    return (lines.groupBy(first_of_month("admission_date").alias("month"), "care_type", "category")
            .agg(F.countDistinct("visit_id").alias("visits"), F.count(F.lit(1)).alias("lines"),
                 _sum("revenue"), F.min("admission_date").alias("oldest_admission"))
            .withColumn("max_age_days", F.datediff(date_lit(as_of), F.col("oldest_admission")).cast("int")))


def retail_medicine_daily_sales(t: Tables) -> DataFrame:
    """Over-the-counter sales per bill day: bills, lines, revenue and distinct items."""
    bills = (medicines.cashiered_medicine_bills(t.medicine_bills)
             .filter(F.col("visit_id") == L.RETAIL_VISIT_ID)
             .select("bill_id", day("billed_at").alias("sale_date")))
    per_day_bills = bills.groupBy("sale_date").agg(F.count(F.lit(1)).alias("bills"))
    lines = (t.medicines.select("bill_id", "item_id", medicines.line_amount().alias("amount"))
             .join(bills, "bill_id", "inner")
             .groupBy("sale_date").agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("revenue"),
                                       F.countDistinct("item_id").alias("items")))
    return (per_day_bills.join(lines, "sale_date", "left")
            .select("sale_date", "bills", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    "revenue", F.coalesce("items", F.lit(0)).cast("bigint").alias("items")))

"""Aggregates: revenue sums, membership flags, distinct text lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import ColumnOrName, col


def agg_revenue(df: DataFrame, keys: Sequence[str], revenue: str = "revenue",
                insurer_pay: str = "insurer_pay") -> DataFrame:
    """Sum revenue and insurer share per group; the remainder is their difference.

    Sums are exact (decimal) and cast to double once; NULL keys form groups.
    """
    return (df.groupBy(*keys)
              .agg(F.sum(revenue).alias("_rev"), F.sum(insurer_pay).alias("_ins"))
              .withColumn("non_insured_revenue", (F.col("_rev") - F.col("_ins")).cast("double"))
              .withColumn(revenue, F.col("_rev").cast("double"))
              .withColumn(insurer_pay, F.col("_ins").cast("double"))
              .drop("_rev", "_ins"))


def any_flags(detail: DataFrame, key: str, flags: dict[str, Column]) -> DataFrame:
    """One row per key with ``flag = true`` when any detail row satisfies it.

    A single grouped pass computes every flag; partial aggregation runs
    before the shuffle, so a key holding many rows ships one row per task.
    """
    return detail.groupBy(key).agg(*[
        F.max(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in flags.items()])


def first_label(order: Sequence[tuple[ColumnOrName, str]], default: str) -> Column:
    """Label of the first true flag in ``order``, else ``default``."""
    expr = None
    for flag, label in order:
        cond = F.coalesce(col(flag), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def agg_distinct_text(df: DataFrame, key: str, item: ColumnOrName, sep: str,
                      name: str) -> DataFrame:
    """One string per key: distinct items sorted by code point, joined by ``sep``.

    Items are de-duplicated per key before the grouping shuffle.
    """
    items = df.select(F.col(key), col(item).alias("_item")).filter(F.col("_item").isNotNull()).distinct()
    return (items.groupBy(key)
                 .agg(F.array_join(F.array_sort(F.collect_list("_item")), sep).alias(name)))

"""Approximate aggregates for dashboards: distinct patients, revenue quantiles, heavy referrers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import day, first_of_month
from ..sources.tables import Tables
from . import services, visits

# HyperLogLog++ relative standard deviation: about 1% error, well inside 5%.
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error about 1/10000 of the group size.
QUANTILE_ACCURACY = 10000
# Share of all lines that makes a referrer "heavy".
HEAVY_SHARE = 0.01


def approx_distinct_patients_by_month(t: Tables) -> DataFrame:
    """Estimated distinct patients per admission month and referrer group (HyperLogLog++).

    Each task keeps one small sketch per group, so no patient ids are
    shuffled, whatever the group sizes.
    """
    v = visits.with_referrer(t, t.visits.select("visit_id", "patient_id", "referrer_id", "admitted_at"))
    return (v.groupBy(first_of_month(day("admitted_at")).alias("month"), "referrer_group")
            .agg(F.approx_count_distinct("patient_id", rsd=DISTINCT_RSD).cast("double")
                 .alias("patients_estimate")))


def approx_line_revenue_quantiles(t: Tables) -> DataFrame:
    """Approximate median and 90th percentile of service line revenue per subgroup code."""
    s = (t.services.filter((F.col("quantity") != 0))
         .select("line_id", "group_id", "subgroup_id",
                 (F.col("total") - F.col("other_source")).cast("double").alias("revenue"))
         .filter(F.col("revenue").isNotNull()))
    s = services.with_group_codes(t, s)
    q = F.percentile_approx("revenue", [0.5, 0.9], QUANTILE_ACCURACY)
    return (s.groupBy("subgroup_code").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("subgroup_code", "lines", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p90")))


def approx_top_referrers(services_df: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Referrers carrying at least ``share`` of all referred service lines.

    Counts per referrer are combined map-side before the shuffle, so even a
    referrer holding a third of all lines ships one partial count per task;
    the result is exact, which meets any approximation bound.
    """
    referred = services_df.filter(F.col("referrer_id").isNotNull())
    total = referred.select(F.count(F.lit(1))).scalar()
    counts = referred.groupBy("referrer_id").agg(F.count(F.lit(1)).alias("lines_estimate"))
    return counts.filter(F.col("lines_estimate") >= total * F.lit(share))

"""What becomes of patients: kept appointments, value segments, chance of another visit."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import date_lit, day
from ..operators.joins import join_semi
from ..session import checkpoint_dir
from ..sources.tables import Tables
from . import medicines, services
from .visits import real_patient

# Days in which a patient counts as having come back.
RETURN_DAYS = 90
# Value ranges that are ranked side by side when patients are scored.
RANK_SLICES = 100


def appointment_outcomes(t: Tables, as_of: _dt.date, grace_days: int = 7) -> DataFrame:
    """Whether each appointment made by ``as_of`` was kept, by which later visit, and that visit's revenue.

    A visit of the same patient within ``grace_days`` of the due day keeps the
    appointment; the nearest one counts.  Appointments and visits meet per
    patient and stretch of days, not in all pairs of a patient.
    """
    visits = t.visits.select("visit_id", "patient_id", "admitted_at")
    booked = (t.appointments.filter(day("created_at") <= date_lit(as_of))
              .select("appointment_id", "visit_id", "created_at", day("due_at").alias("due_date"))
              .join(visits.select("visit_id", "patient_id"), "visit_id", "left"))

    def stretch(d: Column) -> Column:
        return F.floor(F.unix_date(d) / (2 * grace_days + 1))

    due = F.col("due_date")
    wanted = booked.filter(due.isNotNull() & F.col("patient_id").isNotNull()).withColumn(
        "stretch", F.explode(F.sequence(stretch(F.date_sub(due, grace_days)), stretch(F.date_add(due, grace_days)))))
    later = (visits.filter(day("admitted_at") <= date_lit(as_of))
             .select(F.col("visit_id").alias("return_visit_id"), "patient_id", "admitted_at",
                     stretch(day("admitted_at")).alias("stretch")))
    off = F.datediff(day("admitted_at"), due)
    nearest = (wanted.join(later, ["patient_id", "stretch"])
               .filter((F.col("return_visit_id") != F.col("visit_id")) & (F.col("admitted_at") > F.col("created_at"))
                       & (F.abs(off) <= grace_days))
               .groupBy("appointment_id")
               .agg(F.min(F.struct(F.abs(off).alias("distance"), "admitted_at", "return_visit_id",
                                   off.alias("days_off"))).alias("nearest"))
               .select("appointment_id", "nearest.return_visit_id", "nearest.days_off"))
    came = nearest.select(F.col("return_visit_id").alias("visit_id"))
    revenue = services.visit_revenue_totals(join_semi(t.services, came, "visit_id")).select(
        F.col("visit_id").alias("return_visit_id"), F.col("revenue").alias("return_revenue"))
    outcome = (F.when(due.isNull(), "no date").when(F.col("return_visit_id").isNotNull(), "kept")
               .when(F.date_add(due, grace_days) < date_lit(as_of), "missed").otherwise("open"))
    return (booked.join(nearest.join(revenue, "return_visit_id", "left"), "appointment_id", "left")
            .select("appointment_id", "patient_id", "due_date", outcome.alias("outcome"), "return_visit_id",
                    "days_off", "return_revenue"))


def patient_totals(t: Tables, as_of: _dt.date) -> DataFrame:
    """Last visit, number of visits and exact revenue of each patient up to ``as_of``, test patients left out."""
    visits = (t.visits.filter(real_patient() & (day("admitted_at") <= date_lit(as_of)))
              .select("visit_id", "patient_id", day("admitted_at").alias("admission_date")))
    money = "decimal(30,4)"
    bills = medicines.cashiered_medicine_bills(t.medicine_bills).filter(~medicines.is_retail())
    sold = (t.medicines.select("bill_id", (F.col("price") * F.col("quantity")).cast(money).alias("amount"))
            .join(bills.select("bill_id", "visit_id"), "bill_id").select("visit_id", "amount"))
    done = t.services.select("visit_id", (F.col("total") - F.col("other_source")).cast(money).alias("amount"))
    per_visit = done.unionByName(sold).groupBy("visit_id").agg(F.sum("amount").alias("amount"))
    return (visits.join(per_visit, "visit_id", "left").groupBy("patient_id")
            .agg(F.max("admission_date").alias("last_visit"), F.count(F.lit(1)).alias("visits"),
                 F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue")))


def score_of_five(rows: DataFrame, column: str) -> Column:
    """1 to 5 by the share of ``rows`` with a strictly lower value; equal values score the same.

    Distinct values are counted first, then ranked within slices of the value
    range, so no task sorts all rows.  Only the lowest value of each score
    comes back to the driver.
    """
    place = F.unix_date(column) if dict(rows.dtypes)[column] == "date" else F.col(column).cast("double")
    values = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n")).withColumn("place", place.cast("double"))
    cuts = values.approxQuantile("place", [i / RANK_SLICES for i in range(1, RANK_SLICES)], 0.001) or [0.0]
    values = values.withColumn("slice", F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))),
                                                        lambda cut: cut < F.col("place"))))
    # At most RANK_SLICES rows.
    slices = values.groupBy("slice").agg(F.sum("n").alias("held")).select(
        "slice", F.sum("held").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.sum("held").over(Window.partitionBy()).alias("everyone"))
    within = F.sum("n").over(Window.partitionBy("slice").orderBy(column).rowsBetween(Window.unboundedPreceding, -1))
    ranked = values.withColumn("within", within).join(F.broadcast(slices), "slice").withColumn(
        "lower", F.coalesce("before", F.lit(0)) + F.coalesce("within", F.lit(0)))
    lowest = (ranked.groupBy(F.expr("CAST(1 + 5 * lower div everyone AS INT)").alias("score"))
              .agg(F.min(column).alias("value")).collect())
    score = F.lit(1)
    for row in sorted(lowest, key=lambda r: r["score"]):
        score = F.when(F.col(column) >= F.lit(row["value"]), F.lit(row["score"])).otherwise(score)
    return score


def patient_segments(t: Tables, as_of: _dt.date) -> DataFrame:
    """Recency, frequency and revenue score of every patient, and the three digits as a segment code."""
    checkpoint_dir(t.spark)
    totals = patient_totals(t, as_of).checkpoint()
    scored = totals.select("*", score_of_five(totals, "last_visit").alias("recency_score"),
                           score_of_five(totals, "visits").alias("frequency_score"),
                           score_of_five(totals, "revenue").alias("revenue_score"))
    return scored.select("patient_id", "last_visit", "visits", F.col("revenue").cast("double").alias("revenue"),
                         "recency_score", "frequency_score", "revenue_score",
                         F.concat("recency_score", "frequency_score", "revenue_score").alias("segment_code"))


def _visit_habits(visits: DataFrame, first: _dt.date, until: _dt.date) -> DataFrame:
    """Per patient, how often they came between ``first`` and ``until``, over all and lately.

    Visits are taken per 90 days on record: the same number of visits means
    less once the records reach further back.
    """
    ago = F.datediff(date_lit(until), day("admitted_at"))
    stretches = ((until - first).days + 1) / RETURN_DAYS
    habits = visits.filter(ago >= 0).groupBy("patient_id").agg(
        F.log(F.count(F.lit(1)) / stretches).alias("often"), F.log1p(F.count_if(ago < RETURN_DAYS)).alias("lately"))
    return VectorAssembler(inputCols=["often", "lately"], outputCol="habits").transform(habits)


def patient_return_scores(t: Tables, as_of: _dt.date) -> DataFrame:
    """Chance that each patient is admitted again in the 90 days after ``as_of``.

    A logistic regression learns it from the 90 days up to ``as_of``: who
    came back in them, given the visits before.  Later visits are never read.
    Where nobody or everybody came back, all patients get that (smoothed) share.
    """
    visits = t.visits.filter(day("admitted_at") <= date_lit(as_of)).select("patient_id", "admitted_at")
    before = as_of - _dt.timedelta(days=RETURN_DAYS)
    back = visits.filter(day("admitted_at") > date_lit(before)).select("patient_id").distinct()
    first = visits.agg(F.min(day("admitted_at"))).first()[0] or as_of
    known = _visit_habits(visits, min(first, before), before).join(back.withColumn("label", F.lit(1.0)), "patient_id", "left").select(
        "habits", F.coalesce("label", F.lit(0.0)).alias("label"))
    patients, returned = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    now = _visit_habits(visits, first, as_of)
    if returned in (0, patients):
        return now.select("patient_id", F.lit((returned + 1) / (patients + 2)).alias("return_probability"))
    model = LogisticRegression(featuresCol="habits", labelCol="label", regParam=1e-4).fit(known)
    return model.transform(now).select("patient_id", vector_to_array("probability")[1].alias("return_probability"))

"""Payment approval: revenue per visit and day for lines approved in a period or still pending.

Uses the approval rules: unprorated revenue, both placeholder days removed,
bill finish days for retail sales, and specialty from inpatient status and
gastro rooms only.  Pending lines (no approval day yet) belong to every
period and are counted once, because the period is evaluated as a whole.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import labels as L
from ..functions.expressions import date_lit, day
from ..operators.aggregates import agg_revenue
from ..operators.filters import filter_period_or_pending
from ..operators.joins import join_semi, join_valid_interval, left_join_skip_nulls
from ..sources.tables import Tables
from . import codes, ledger, medicines, services, visits

APPROVAL_LINE_COLUMNS = (
    "source", "line_id", "admission_date", "discharge_date", "service_date", "approval_date",
    "visit_id", "patient_code", "patient_name", "birth_year", "referrer_code", "referrer_name",
    "referrer_group", "category", "care_type", "specialty", "revenue", "insurer_pay")

SUMMARY_KEYS = ("admission_date", "discharge_date", "service_date", "approval_date", "visit_id",
                "patient_code", "patient_name", "birth_year", "referrer_name", "referrer_group",
                "category", "care_type", "specialty", "salesperson")
SUMMARY_COLUMNS = SUMMARY_KEYS[:13] + ("revenue", "insurer_pay", "non_insured_revenue", "salesperson")


def _inpatient() -> Column:
    return F.coalesce(F.col("visit_type") == L.INPATIENT_VISIT_TYPE, F.lit(False))


def _approval_specialty(gastro_flag: str) -> Column:
    return (F.when(_inpatient(), F.lit(L.INPATIENT_SPECIALTY))
            .when(F.coalesce(F.col(gastro_flag), F.lit(False)), F.lit(L.GASTRO))
            .otherwise(F.lit(L.GENERAL)))


def _visit_columns(t: Tables) -> DataFrame:
    """Visit fields the approval lines carry, with their gastro flags (built once per table set)."""
    return t.memo("approval_visit_columns", lambda: _build_visit_columns(t))


def _build_visit_columns(t: Tables) -> DataFrame:
    """Visit fields the approval lines carry, with their gastro flags, one row per visit."""
    svc_flags = (t.services.filter(F.col("visit_id").isNotNull())
                 .groupBy("visit_id").agg(F.max(F.coalesce(visits.in_gastro_room(t.services), F.lit(False))).alias("svc_gastro")))
    bill_flags = (t.medicine_bills.filter(F.col("visit_id") != L.RETAIL_VISIT_ID)
                  .groupBy("visit_id").agg(F.max(F.coalesce(visits.in_gastro_room(t.medicine_bills), F.lit(False)))
                                           .alias("bill_gastro")))
    dates = visits.sentinel_date_columns()
    return (t.visits.join(svc_flags, "visit_id", "left").join(bill_flags, "visit_id", "left")
            .select("visit_id", "patient_code", "patient_name", "birth_year", "visit_type", "referrer_id",
                    "discharged_at", "approved_at",
                    day("admitted_at").alias("v_admission_date"),
                    dates["approval_date"].alias("v_approval_date"),
                    dates["approval_discharge_date"].alias("v_discharge_date"),
                    visits.real_patient().alias("real_patient"),
                    _approval_specialty("svc_gastro").alias("service_specialty"),
                    _approval_specialty("bill_gastro").alias("medicine_specialty")))


def _with_referrer(t: Tables, df: DataFrame) -> DataFrame:
    refs = codes.referrers(t).select("referrer_id", "referrer_code", F.col("referrer_name").alias("_rname"),
                                     F.col("group_name").alias("_gname"))
    return (df.join(refs, "referrer_id", "left")
            .withColumn("referrer_name", F.coalesce("_rname", F.lit(L.WALK_IN_UPPER)))
            .withColumn("referrer_group", F.coalesce("_gname", F.lit(L.WALK_IN_UPPER)))
            .drop("_rname", "_gname"))


def _service_lines(t: Tables, v: DataFrame) -> DataFrame:
    lines = (t.services.filter((F.col("quantity") != 0) & F.col("visit_id").isNotNull())
             .select("line_id", "visit_id", "record_id", "referrer_id", "group_id", "performed_at",
                     "total", "other_source", "insurer_pay"))
    # Lines are shuffled once, by visit, before they take on the wide columns of the visit.
    s = services.with_record_facts(lines.repartition("visit_id"), lines, t.records)
    v = v.filter(F.col("real_patient")).drop("referrer_id").join(services.reception_days(t.receptions), "visit_id", "left")
    s = services.repeat_per_reception(s.join(v, "visit_id", "inner"), "performed_at")
    s = _with_referrer(t, s)
    return s.select(
        F.lit("service").alias("source"), "line_id",
        F.col("v_admission_date").alias("admission_date"),
        F.col("v_discharge_date").alias("discharge_date"),
        day("performed_at").alias("service_date"),
        F.col("v_approval_date").alias("approval_date"),
        "visit_id", "patient_code", "patient_name", "birth_year", "referrer_code", "referrer_name",
        "referrer_group", services.category(F.col("group_id")).alias("category"),
        visits.care_type(F.col("visit_type")).alias("care_type"),
        F.col("service_specialty").alias("specialty"),
        (F.col("total") - F.col("other_source")).cast("decimal(38,4)").alias("revenue"),
        F.col("insurer_pay").cast("decimal(38,4)").alias("insurer_pay"))


def _retail_specialty(bills: DataFrame) -> Column:
    """Specialty of retail sales as a scalar: all retail bills share visit 0.

    An uncorrelated scalar subquery: evaluated once, then used as a constant
    on every retail line.
    """
    any_gastro = (bills.filter(F.col("visit_id") == L.RETAIL_VISIT_ID)
                  .select(F.max(F.coalesce(visits.in_gastro_room(bills), F.lit(False)))).scalar())
    return F.when(F.coalesce(any_gastro, F.lit(False)), F.lit(L.GASTRO)).otherwise(F.lit(L.GENERAL))


def _medicine_lines(t: Tables, v: DataFrame, retail_specialty: Column) -> DataFrame:
    bills = medicines.cashiered_medicine_bills(t.medicine_bills)
    vcols = [c for c in v.columns if c != "visit_id"]
    # Bills, fewer than their lines, meet the visits; the lines come last.
    visit_bills = services.with_same_day_receptions(
        bills.filter(~medicines.is_retail()), t.receptions, "cashiered_at").drop("reception_type").join(v, "visit_id", "left")
    retail = bills.filter(medicines.is_retail()).select(
        "*", *[F.lit(None).cast(v.schema[c].dataType).alias(c) for c in vcols])
    retail = retail.withColumn("medicine_specialty", retail_specialty)
    m = t.medicines.select("line_id", "bill_id",
                           (F.col("price") * F.col("quantity")).cast("decimal(38,4)").alias("amount"))
    m = _with_referrer(t, m.join(visit_bills.unionByName(retail), "bill_id", "inner"))
    dates = medicines.approval_bill_dates("discharged_at", "approved_at")
    ledger_dates = medicines.ledger_bill_dates("_adm_at")
    m = m.withColumn("_adm_at", F.col("v_admission_date").cast("timestamp_ntz"))
    return m.select(
        F.lit("medicine").alias("source"), "line_id",
        ledger_dates["admission_date"].alias("admission_date"),
        dates["discharge_date"].alias("discharge_date"),
        ledger_dates["service_date"].alias("service_date"),
        dates["approval_date"].alias("approval_date"),
        F.when(~medicines.is_retail(), F.col("visit_id")).alias("visit_id"),
        "patient_code", "patient_name", "birth_year", "referrer_code", "referrer_name", "referrer_group",
        F.lit(L.PRESCRIBED_MEDICINE).alias("category"),
        F.when((F.col("visit_type") == 1) | medicines.is_retail(), F.lit(L.OUTPATIENT))
        .otherwise(F.lit(L.INPATIENT)).alias("care_type"),
        F.col("medicine_specialty").alias("specialty"),
        F.col("amount").alias("revenue"),
        F.lit(0).cast("decimal(38,4)").alias("insurer_pay"))


def _wanted(approved: Column, start: _dt.date, end: _dt.date, pending: bool) -> Column:
    """Approved in the period or, with ``pending``, not yet."""
    return F.coalesce(approved.between(date_lit(start), date_lit(end)), F.lit(pending))


def approval_tables(t: Tables, start: _dt.date, end: _dt.date, pending: bool = True) -> Tables:
    """The tables cut to what is approved in [start, end] or, with ``pending``, not yet.

    Visits bring all their lines, receptions, records and bills.  Retail bills
    are judged by their own approval day; bills of unknown visits are pending.
    """
    approved = visits.sentinel_date_columns()["approval_date"]
    ids = t.visits.filter(_wanted(approved, start, end, pending)).select("visit_id")
    lines = join_semi(t.services, ids, "visit_id")
    # Retail bills have no visit: a NULL key matches nothing and is spread over the tasks of the join.
    retail = medicines.is_retail()
    known = t.visits.select(F.col("visit_id").alias("_visit"), _wanted(approved, start, end, pending).alias("_wanted"))
    own_day = medicines.approval_bill_dates(F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("timestamp_ntz"))["approval_date"]
    bills = (left_join_skip_nulls(t.medicine_bills.withColumn("_visit", F.when(~retail, F.col("visit_id"))), known, "_visit", "bill_id")
             .filter(F.when(retail, _wanted(own_day, start, end, pending)).otherwise(F.coalesce("_wanted", F.lit(pending))))
             .select(*t.medicine_bills.columns))
    return t.replace(visits=join_semi(t.visits, ids, "visit_id"), services=lines, medicine_bills=bills,
                     records=join_semi(t.records, lines.select("record_id"), "record_id"),
                     receptions=join_semi(t.receptions, ids.union(bills.select("visit_id")), "visit_id"))


def approval_lines_exact(t: Tables, period: tuple[_dt.date, _dt.date] | None = None, pending: bool = True) -> DataFrame:
    """Approval lines with exact decimal money, for summing.

    With ``period``, all tables are cut to it (see :func:`approval_tables`)
    before anything is grouped; only the specialty of retail sales is drawn
    from all their bills.
    """
    retail_specialty = _retail_specialty(t.medicine_bills)
    if period is not None and period != (_dt.date.min, _dt.date.max):
        t = approval_tables(t, *period, pending)
    v = _visit_columns(t)
    return _service_lines(t, v).unionByName(_medicine_lines(t, v, retail_specialty))


def approval_revenue_lines(t: Tables) -> DataFrame:
    """Service and medicine lines under the approval rules, before grouping."""
    lines = approval_lines_exact(t)
    return lines.select(*[F.col(c).cast("double").alias(c) if c in ("revenue", "insurer_pay") else F.col(c)
                          for c in APPROVAL_LINE_COLUMNS])


def payment_approval_summary(t: Tables, start: _dt.date, end: _dt.date,
                             open_end: _dt.date = L.APPROVAL_OPEN_END, pending: bool = True) -> DataFrame:
    """Revenue, insurer share and remainder per visit, dates, category and salesperson.

    Lines approved in [start, end] or, unless ``pending`` is off, not yet, each attributed to every
    owner whose range covers its admission day (open ranges end at
    ``open_end``).  Money is summed exactly and printed as double.
    """
    lines = approval_lines_exact(t, (start, end), pending).filter(_wanted(F.col("approval_date"), start, end, pending))
    lines = join_valid_interval(
        lines, ledger.owners(t), [("referrer_code", "referrer_code"), ("referrer_group", "group_name")],
        at=F.col("admission_date"), start="valid_from", end="valid_to", open_end=open_end,
        dim_columns=("salesperson",), last_day=ledger.last_day_of_long_list(t))
    return agg_revenue(lines, list(SUMMARY_KEYS)).select(*SUMMARY_COLUMNS)


def approvals_in_period_or_pending(visits_df: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    v = visits_df.select("visit_id", visits.sentinel_date_columns()["approval_date"].alias("approval_date"))
    return (filter_period_or_pending(v, "approval_date", start, end)
            .withColumn("pending", F.col("approval_date").isNull()))


def sales_attribution(t: Tables, open_end: _dt.date | None = None) -> DataFrame:
    """Every owner of each visit's referrer on its admission day (none gives NULL)."""
    refs = codes.referrers(t).select("referrer_id", "referrer_code", "group_name")
    v = (t.visits.select("visit_id", "referrer_id", day("admitted_at").alias("admission_date"))
         .join(refs, "referrer_id", "left"))
    out = join_valid_interval(
        v, ledger.owners(t), [("referrer_code", "referrer_code"), ("group_name", "group_name")],
        at=F.col("admission_date"), start="valid_from", end="valid_to", open_end=open_end,
        dim_columns=("salesperson",), last_day=ledger.last_day_of_long_list(t))
    return out.select("visit_id", "referrer_code", "salesperson")


"""Where ledger money goes missing: lines that never reach the ledger, revenue without a salesperson."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import labels as L
from ..functions.expressions import date_lit, day, timestamp_lit
from ..functions.periods import in_period
from ..operators.joins import bounded_broadcast, join_valid_interval, left_join_skip_nulls
from ..sources.tables import Tables
from . import ledger, medicines
from .visits import real_patient


def _reasons(rules: dict[str, Column]) -> Column:
    """Names of the rules that hold for a row."""
    return F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))


def ledger_excluded_lines(t: Tables) -> DataFrame:
    """Service and medicine lines that the revenue ledger leaves out, one row per line and reason.

    Together with the ledger over all history they account for every source
    line: a line is either here or there.
    """
    visits = t.visits.select("visit_id", "patient_name", "admitted_at", F.col("visit_id").isNotNull().alias("found"))
    lines = t.services.select("line_id", "visit_id", "record_id", "quantity",
                              (F.col("total") - F.col("other_source")).cast("double").alias("amount"))
    lines = left_join_skip_nulls(lines, visits, "visit_id").join(
        t.records.select("record_id", "status", "discharge_type"), "record_id", "left")
    service = lines.select("line_id", "visit_id", "amount", _reasons({
        "quantity": F.coalesce("quantity", F.lit(0)) == 0,
        "record cancelled": F.col("status") == L.CANCELLED_RECORD_STATUS,
        "discharge type": F.col("discharge_type") == L.EXCLUDED_DISCHARGE_TYPE,
        "no visit": F.col("found").isNull(),
        "no name": F.col("found") & F.col("patient_name").isNull(),
        "test patient": ~real_patient()}).alias("reasons"))

    # Retail bills have no visit; without a key they are spread over the tasks of the visit join.
    retail = medicines.is_retail()
    bills = left_join_skip_nulls(t.medicine_bills.withColumn("_visit", F.when(~retail, F.col("visit_id"))),
                                 visits.withColumnRenamed("visit_id", "_visit"), "_visit", "bill_id")
    dated = day(F.when(retail, F.col("billed_at")).otherwise(F.col("admitted_at")))
    bills = bills.select("bill_id", "visit_id", _reasons({
        "void bill": ~F.col("is_void").eqNullSafe(0),
        "not cashiered": F.coalesce(F.col("cashiered_at") == timestamp_lit(medicines.NOT_YET_TIME), F.lit(True)),
        "no visit": ~retail & F.col("found").isNull(),
        "no date": dated == date_lit(L.NOT_YET_DAY)}).alias("reasons"))
    medicine = (t.medicines.select("line_id", "bill_id", medicines.line_amount().alias("amount"))
                .join(bills, "bill_id", "left")
                .select("line_id", "visit_id", "amount",
                        F.coalesce("reasons", F.array(F.lit("no bill"))).alias("reasons")))

    both = (service.withColumn("source", F.lit("service"))
            .unionByName(medicine.withColumn("source", F.lit("medicine"))))
    return both.select("source", "line_id", F.explode("reasons").alias("reason"), "visit_id", "amount")


def unattributed_revenue(t: Tables, start: _dt.date, end: _dt.date) -> DataFrame:
    """Ledger revenue of the period that no salesperson is credited with, per referrer and cause.

    The causes tell how to mend the ownership list: ``no referrer`` (nothing
    to mend), ``no name`` (the range names nobody), ``spelling`` (a range
    covers the day under another case or with stray spaces), ``date gap`` (the
    referrer is listed, but not for the day) and ``no owner``.  Lines are
    summed per referrer and day before the list is searched.
    """
    owners = ledger.owners(t).withColumn("listed", F.col("valid_from").isNotNull())
    lines = ledger.ledger_lines(t, period=(start, end)).filter(in_period("admission_date", start, end))
    owned = join_valid_interval(lines, owners, [("referrer_code", "referrer_code"), ("referrer_group", "group_name")],
                                at="admission_date", start="valid_from", end="valid_to", open_end=end,
                                dim_columns=("salesperson", "listed"))
    daily = (owned.filter(F.col("salesperson").isNull())
             .groupBy("referrer_code", "referrer_group", "admission_date", "listed")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("revenue").cast("decimal(30,12)")).alias("revenue")))

    def plain(c: str) -> Column:
        return F.lower(F.trim(F.col(c)))

    ranges = (t.referrer_owners.groupBy(plain("referrer_code").alias("plain_code"),
                                        plain("group_name").alias("plain_group"))
              .agg(F.collect_set(F.struct("valid_from", "valid_to")).alias("ranges")))
    ranges = bounded_broadcast(ranges, t.dimension_rows["referrer_owners"])
    covered = F.exists("ranges", lambda r: (r["valid_from"] <= F.col("admission_date"))
                       & (r["valid_to"].isNull() | (r["valid_to"] >= F.col("admission_date"))))
    cause = (F.when(F.col("referrer_code").isNull(), "no referrer").when(F.col("listed"), "no name")
             .when(F.col("ranges").isNull(), "no owner").when(covered, "spelling").otherwise("date gap"))
    found = daily.join(ranges, (plain("referrer_code") == F.col("plain_code"))
                       & (plain("referrer_group") == F.col("plain_group")), "left")
    return (found.groupBy("referrer_code", "referrer_group", cause.alias("cause"))
            .agg(F.sum("lines").alias("lines"), F.sum("revenue").cast("double").alias("revenue"),
                 F.min("admission_date").alias("first_day"), F.max("admission_date").alias("last_day")))

"""The ledger of a month as it stood at the end of each day.

Lines reach the source system late, medicines are paid for later, and visits
are paid and approved after the patient has left.  A load of the ledger on day
D sees only what was there by the end of D.  As the rows of a visit change on
few days only, the ledger is computed once per visit and change, not once per
day: each state of a visit is treated as a visit of its own whose id also holds
the days on which it counted.
"""

from __future__ import annotations

import calendar
import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import date_lit, day
from ..functions.periods import in_period
from ..operators.joins import join_semi
from ..session import checkpoint_dir
from ..sinks import targets
from ..sources.tables import Tables
from . import ledger, medicines

# What the log of visit states holds as of each change.
STATE_COLUMNS = ("discharged_at", "approved_at", "cost_updated_at", "is_paid", "is_approved")
LINE_KEYS = ("source", "line_id")
LOADED_COLUMNS = LINE_KEYS + ledger.LEDGER_COLUMNS
CHANGING_COLUMNS = ("discharge_date", "paid_state", "specialty")


def _month(month: _dt.date) -> tuple[_dt.date, _dt.date]:
    return month.replace(day=1), month.replace(day=calendar.monthrange(month.year, month.month)[1])


def _bill_day() -> Column:
    """Day on which a medicine bill is both written and through the cashier."""
    return F.greatest(day("billed_at"), day("cashiered_at"))


def _arrived_lines(t: Tables, ids: DataFrame) -> DataFrame:
    """(line_id, visit_id, seen_on) of the visits' lines that have reached the source system."""
    arrivals = t["service_arrivals"].select("line_id", day("arrived_at").alias("seen_on"))
    return join_semi(t.services, ids, "visit_id").select("line_id", "visit_id").join(arrivals, "line_id")


def visit_changes(t: Tables, month: _dt.date, last: _dt.date) -> DataFrame:
    """(visit_id, changed_on): days up to ``last`` from which the month's ledger rows of a visit may differ.

    A visit is there once it is admitted and has a state; what happened
    before the month or before that counts from then on.
    """
    start, end = _month(month)
    v = t.visits.filter(in_period("admitted_at", start, min(end, last))).select("visit_id", day("admitted_at").alias("admitted_on"))
    ids = v.select("visit_id")
    states = join_semi(t["visit_states"], ids, "visit_id").select("visit_id", day("changed_at").alias("seen_on"))
    bills = join_semi(t.medicine_bills, ids, "visit_id").select("visit_id", _bill_day().alias("seen_on"))
    known = states.groupBy("visit_id").agg(F.min("seen_on").alias("known_on"))
    seen = states.union(bills).union(_arrived_lines(t, ids).select("visit_id", "seen_on")).distinct()
    changed_on = F.greatest("seen_on", "admitted_on", "known_on", date_lit(start))
    return (seen.join(v.join(known, "visit_id"), "visit_id").select("visit_id", changed_on.alias("changed_on"))
            .filter(F.col("changed_on") <= date_lit(last)).distinct())


def _spans(changes: DataFrame, last: _dt.date) -> DataFrame:
    """(visit_id, valid_from, valid_to): each change counts until the day before the next."""
    following = F.lead("changed_on").over(Window.partitionBy("visit_id").orderBy("changed_on"))
    return changes.select("visit_id", F.col("changed_on").alias("valid_from"),
                          F.coalesce(F.date_sub(following, 1), date_lit(last)).alias("valid_to"))


def _rows_in_spans(t: Tables, month: _dt.date, last: _dt.date, spans: DataFrame, retail_after: _dt.date | None = None) -> DataFrame:
    """Ledger rows of every span of a visit, as of its first day, and of retail sales: with ``valid_from``, ``valid_to``.

    Retail sales count from the day they are paid, and only those paid after
    ``retail_after`` if it is given.
    """
    start, end = _month(month)
    checkpoint_dir(t.spark)
    days = (last - start).days + 1
    spans = spans.withColumn("span_id", (F.col("visit_id") * days + F.datediff("valid_from", date_lit(start))) * days
                             + F.datediff("valid_to", date_lit(start))).checkpoint()
    ids = spans.select("visit_id").distinct()

    def in_spans(rows: DataFrame, seen_on: Column | None = None) -> DataFrame:
        """A copy of each row for every span of its visit that begins on or after the day the row was seen."""
        copies = rows.join(spans.select("visit_id", "span_id", "valid_from"), "visit_id")
        copies = copies if seen_on is None else copies.filter(seen_on <= F.col("valid_from"))
        return copies.withColumn("visit_id", F.col("span_id"))

    latest = F.max_by(F.struct(*STATE_COLUMNS), F.struct("changed_at", "change_id")).alias("state")
    states = in_spans(t["visit_states"], day("changed_at")).groupBy("visit_id").agg(latest).select("visit_id", "state.*")
    v = in_spans(t.visits.drop(*STATE_COLUMNS)).join(states, "visit_id")
    arrived = _arrived_lines(t, ids).select("line_id", "seen_on")
    retail = t.medicine_bills.filter(medicines.is_retail() & (_bill_day() <= date_lit(last)))
    if retail_after is not None:
        retail = retail.filter(_bill_day() > date_lit(retail_after))
    as_loaded = t.replace(
        visits=v.select(*t.visits.columns),
        services=in_spans(t.services.join(arrived, "line_id"), F.col("seen_on")).select(*t.services.columns),
        receptions=in_spans(t.receptions).select(*t.receptions.columns),
        medicine_bills=in_spans(t.medicine_bills, _bill_day()).select(*t.medicine_bills.columns))
    ledger.know_admitted_visits(as_loaded, (start, end), lambda: spans.select(F.col("span_id").alias("visit_id")))

    of_visits = (ledger.service_revenue_lines(as_loaded, period=(start, end)).withColumn("source", F.lit("service"))
                 .unionByName(ledger.medicine_revenue_lines(as_loaded, period=(start, end)).withColumn("source", F.lit("medicine"))))
    span = F.pmod("visit_id", F.lit(days * days))
    of_visits = of_visits.select(
        "*", F.date_add(date_lit(start), F.floor(span / days).cast("int")).alias("valid_from"),
        F.date_add(date_lit(start), (span % days).cast("int")).alias("valid_to")).withColumn(
        "visit_id", F.expr(f"(visit_id - pmod(visit_id, {days * days})) div {days * days}"))
    paid = (t.medicines.select("line_id", "bill_id").join(retail.select("bill_id", _bill_day().alias("paid_on")), "bill_id")
            .select("line_id", F.greatest("paid_on", date_lit(start)).alias("valid_from"), date_lit(last).alias("valid_to")))
    of_retail = (ledger.medicine_revenue_lines(t.replace(medicine_bills=retail), period=(start, end))
                 .withColumn("source", F.lit("medicine")).join(paid, "line_id"))
    lines = of_visits.unionByName(of_retail).filter(in_period("admission_date", start, end))
    return ledger.with_salesperson(t, lines, open_end=end).select(*LOADED_COLUMNS, "valid_from", "valid_to")


def ledger_versions(t: Tables, month: _dt.date, last_load: _dt.date) -> DataFrame:
    """Every ledger row of the month in every state it had by ``last_load``, with the first and last day it counted."""
    return _rows_in_spans(t, month, last_load, _spans(visit_changes(t, month, last_load), last_load))


def ledger_line_history(t: Tables, month: _dt.date, last_load: _dt.date) -> DataFrame:
    """The month's ledger as loaded on each day from its first to ``last_load``."""
    loaded = F.explode(F.sequence("valid_from", "valid_to")).alias("load_date")
    return ledger_versions(t, month, last_load).select(loaded, *LOADED_COLUMNS)


def ledger_load(t: Tables, month: _dt.date, load_date: _dt.date, after: _dt.date | None = None) -> DataFrame:
    """The month's ledger as loaded on one day, or only the visits changed and the retail sales paid ``after`` another."""
    changes = visit_changes(t, month, load_date)
    if after is not None:
        changes = changes.filter(F.col("changed_on") > date_lit(after))
    spans = changes.select("visit_id").distinct().select(
        "visit_id", date_lit(load_date).alias("valid_from"), date_lit(load_date).alias("valid_to"))
    return _rows_in_spans(t, month, load_date, spans, after).select(*LOADED_COLUMNS)


def ledger_month_changes(t: Tables, month: _dt.date, first_load: _dt.date, last_load: _dt.date) -> DataFrame:
    """Lines added to the month's ledger, or changed in it, between two loads, with the values before and after."""
    def as_of(load: _dt.date, *columns: str) -> Column:
        counted = date_lit(load).between(F.col("valid_from"), F.col("valid_to"))
        return F.max(F.when(counted, F.struct(*columns)))

    lines = (ledger_versions(t, month, last_load).groupBy(*LINE_KEYS)
             .agg(F.min("valid_from").alias("first_seen"), as_of(first_load, *CHANGING_COLUMNS).alias("old"),
                  as_of(last_load, *CHANGING_COLUMNS, "visit_id", "admission_date", "revenue").alias("new")))
    same = F.lit(True)
    for c in CHANGING_COLUMNS:
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    added = F.col("old").isNull()
    before_after = [F.col(f"{side}.{c}").alias(f"{c}_{name}") for c in CHANGING_COLUMNS for side, name in (("old", "before"), ("new", "after"))]
    return lines.filter(F.col("new").isNotNull() & (added | ~same)).select(
        *LINE_KEYS, F.when(added, "added").otherwise("changed").alias("change"), "first_seen",
        "new.visit_id", "new.admission_date", "new.revenue", *before_after)


def ledger_nightly_refresh(t: Tables, month: _dt.date, from_day: _dt.date, to_day: _dt.date, target: str) -> DataFrame:
    """Bring a target that holds the month's load of ``from_day`` to that of ``to_day``; returns its rows.

    Only visits on which something has changed since, and retail sales paid
    since, are computed and replaced.  Lines never leave the ledger, so their
    keys tell which stored rows the new ones replace.
    """
    targets.load_upsert(ledger_load(t, month, to_day, after=from_day), target, LINE_KEYS)
    return targets.read_target(t.spark, target).select(*LOADED_COLUMNS)

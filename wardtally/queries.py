"""Runnable jobs, one per named query: ``fn(spark, location) -> DataFrame``.

``location`` is the folder holding the source tables.  Period reports run
over all history unless a period is given; jobs that need "today" default to
the latest admission day in the tables, so a rerun on the same data gives
the same rows.  Jobs that load a target write it under the shared
checkpoint folder (``spark.checkpoint.dir``) unless a target is given.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.expressions import day
from .functions.export import dates_to_text as _dates_to_text
from .functions.periods import assign_date_batch, check_slice_days, filter_period, report_period_bounds
from .plans import (analytics, approval, approximate, audits, codes, followup, jobs, ledger, medicines,
                    history, patients, persons, reconciliation, services, treatments, visits)
from .session import configure, work_path
from .sinks import targets
from .sources import load_tables as _load_tables
from .sources.sql import DAILY_SERVICE_REVENUE_SQL, VALID_RECEIPTS_SQL, sql_for_period

log = logging.getLogger(__name__)


def load_tables(spark: SparkSession, location: str):
    """The source tables, with the report session settings applied to ``spark`` first."""
    configure(spark)
    return _load_tables(spark, location)

# "All history": every date that a column can hold; rows without a date stay out.
ALL_TIME = (_dt.date.min, _dt.date.max)


def latest_admission_day(spark: SparkSession, location: str) -> _dt.date:
    """The last admission day in the tables: the default "today" of daily and monthly jobs."""
    t = load_tables(spark, location)
    return t.visits.agg(F.max(day("admitted_at"))).first()[0]


def admission_span(spark: SparkSession, location: str) -> tuple[_dt.date, _dt.date]:
    t = load_tables(spark, location)
    row = t.visits.agg(F.min(day("admitted_at")), F.max(day("admitted_at"))).first()
    return row[0], row[1]


def _target(spark: SparkSession, name: str, target: str | None) -> str:
    return target or work_path(spark, f"targets/{name}")


# -- reports -----------------------------------------------------------------

def revenue_ledger(spark: SparkSession, location: str, start: _dt.date = ALL_TIME[0],
                   end: _dt.date = ALL_TIME[1], target: str | None = None,
                   single_match: bool = False) -> DataFrame:
    """Write the revenue ledger of the period to its target (swap on success); return its rows.

    ``single_match`` keeps each line once instead of once per same-day
    reception and per overlapping owner.
    """
    t = load_tables(spark, location)
    path = _target(spark, "revenue_ledger", target)
    targets.load_overwrite(ledger.revenue_ledger(t, start, end, single_match=single_match), path)
    out = targets.read_target(spark, path)
    log.info("revenue ledger %s..%s: %d rows", start, end, targets.target_row_count(spark, path))
    return out


def revenue_ledger_treating_doctor(spark: SparkSession, location: str, start: _dt.date = ALL_TIME[0],
                                   end: _dt.date = ALL_TIME[1], target: str | None = None) -> DataFrame:
    t = load_tables(spark, location)
    path = _target(spark, "revenue_ledger_treating_doctor", target)
    targets.load_overwrite(ledger.revenue_ledger_treating_doctor(t, start, end), path)
    return targets.read_target(spark, path)


def service_revenue_lines(spark: SparkSession, location: str) -> DataFrame:
    return ledger.service_revenue_lines(load_tables(spark, location))


def medicine_revenue_lines(spark: SparkSession, location: str) -> DataFrame:
    return ledger.medicine_revenue_lines(load_tables(spark, location))


def approval_revenue_lines(spark: SparkSession, location: str) -> DataFrame:
    return approval.approval_revenue_lines(load_tables(spark, location))


def payment_approval_summary(spark: SparkSession, location: str, start: _dt.date = ALL_TIME[0],
                             end: _dt.date = ALL_TIME[1], target: str | None = None) -> DataFrame:
    t = load_tables(spark, location)
    path = _target(spark, "payment_approval", target)
    targets.load_overwrite(approval.payment_approval_summary(t, start, end), path)
    return targets.read_target(spark, path)


def followup_booked(spark: SparkSession, location: str, start: _dt.date = ALL_TIME[0],
                    end: _dt.date = ALL_TIME[1]) -> DataFrame:
    return followup.followup_booked(load_tables(spark, location), start, end)


def followup_unbooked(spark: SparkSession, location: str, start: _dt.date = ALL_TIME[0],
                      end: _dt.date = ALL_TIME[1]) -> DataFrame:
    return followup.followup_unbooked(load_tables(spark, location), start, end)


def followup_list(spark: SparkSession, location: str, start: _dt.date = ALL_TIME[0],
                  end: _dt.date = ALL_TIME[1], target: str | None = None) -> DataFrame:
    """Write the sorted call list to its target and return it in call order."""
    t = load_tables(spark, location)
    path = _target(spark, "followup_list", target)
    targets.load_overwrite(followup.followup_list(t, start, end), path)
    return targets.read_target(spark, path).orderBy(F.col("visit_date").asc_nulls_last(),
                                                   F.col("visit_id").asc_nulls_last())


def run_all_reports(spark: SparkSession, location: str, today: _dt.date | None = None,
                    targets_root: str | None = None) -> DataFrame:
    t = load_tables(spark, location)
    today = today or latest_admission_day(spark, location)
    return jobs.run_all_reports(t, today, targets_root or work_path(spark, "targets/run_all_reports"))


def run_selected_reports(spark: SparkSession, location: str,
                         names: tuple[str, ...] = ("followup_list", "monthly_kpis", "revenue_ledger",
                                                   "followup_list"),
                         today: _dt.date | None = None, targets_root: str | None = None) -> DataFrame:
    t = load_tables(spark, location)
    today = today or latest_admission_day(spark, location)
    return jobs.run_reports(t, names, today, targets_root or work_path(spark, "targets/run_selected_reports"))


# -- building blocks -----------------------------------------------------------

def first_treatment_per_record(spark: SparkSession, location: str) -> DataFrame:
    return treatments.first_treatment_per_record(load_tables(spark, location).treatments)


def treatment_effective_location(spark: SparkSession, location: str) -> DataFrame:
    return treatments.treatment_effective_location(load_tables(spark, location).treatments)


def treatment_first_attributes(spark: SparkSession, location: str) -> DataFrame:
    return treatments.treatment_first_attributes(load_tables(spark, location).treatments)


def valid_service_invoices(spark: SparkSession, location: str) -> DataFrame:
    return services.valid_service_invoices(load_tables(spark, location).invoices)


def invoice_discount_proration(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return services.invoice_discount_proration(t.services, t.invoices)


def cashiered_medicine_bills(spark: SparkSession, location: str) -> DataFrame:
    return medicines.cashiered_medicine_bills(load_tables(spark, location).medicine_bills)


def cashiered_medicine_lines(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return medicines.cashiered_medicine_lines(t.medicines, t.medicine_bills)


def line_amounts_unprorated(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    svc = t.services.select(
        F.lit("service").alias("source"), "line_id",
        (F.col("total") - F.col("other_source")).cast("double").alias("revenue"),
        F.col("other_source").cast("double").alias("discount"),
        F.col("insurer_pay").cast("double").alias("insurer_pay"))
    med = medicines.cashiered_medicine_lines(t.medicines, t.medicine_bills).select(
        F.lit("medicine").alias("source"), "line_id", F.col("amount").alias("revenue"),
        F.lit(0.0).alias("discount"), F.lit(0.0).alias("insurer_pay"))
    return svc.unionByName(med)


def service_line_group_codes(spark: SparkSession, location: str) -> DataFrame:
    return services.service_line_group_codes(load_tables(spark, location))


def service_line_staff_places(spark: SparkSession, location: str) -> DataFrame:
    return services.service_line_staff_places(load_tables(spark, location))


def service_reception_type(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return services.service_reception_type(t.services, t.receptions)


def referrer_group_names(spark: SparkSession, location: str) -> DataFrame:
    return codes.referrer_group_names(load_tables(spark, location).catalog)


def visit_code_labels(spark: SparkSession, location: str) -> DataFrame:
    return visits.visit_code_labels(load_tables(spark, location).visits)


def visit_sentinel_dates(spark: SparkSession, location: str) -> DataFrame:
    return visits.visit_sentinel_dates(load_tables(spark, location).visits)


def visit_discharge_date(spark: SparkSession, location: str) -> DataFrame:
    return visits.visit_discharge_date(load_tables(spark, location).visits)


def medicine_bill_dates_ledger(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return medicines.medicine_bill_dates_ledger(t.medicine_bills, t.visits)


def medicine_bill_dates_approval(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return medicines.medicine_bill_dates_approval(t.medicine_bills, t.visits)


def visit_specialty_ledger(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return visits.visit_specialty_ledger(t.visits, t.services)


def visit_specialty_approval(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return visits.visit_specialty_approval(t.visits, t.services, t.medicine_bills)


def sales_attribution(spark: SparkSession, location: str, open_end: _dt.date | None = None) -> DataFrame:
    return approval.sales_attribution(load_tables(spark, location), open_end)


def visit_revenue_totals(spark: SparkSession, location: str) -> DataFrame:
    return services.visit_revenue_totals(load_tables(spark, location).services)


def approvals_in_period_or_pending(spark: SparkSession, location: str, start: _dt.date = ALL_TIME[0],
                                   end: _dt.date = ALL_TIME[1]) -> DataFrame:
    return approval.approvals_in_period_or_pending(load_tables(spark, location).visits, start, end)


def visit_address_text(spark: SparkSession, location: str) -> DataFrame:
    return visits.visit_address_text(load_tables(spark, location))


def visit_diagnosis_text(spark: SparkSession, location: str) -> DataFrame:
    return visits.visit_diagnosis_text(load_tables(spark, location).visits)


def contactable_visits(spark: SparkSession, location: str) -> DataFrame:
    return visits.contactable_visits(load_tables(spark, location).visits)


def non_health_check_visits(spark: SparkSession, location: str) -> DataFrame:
    return visits.non_health_check_visits(load_tables(spark, location))


def visits_without_booking(spark: SparkSession, location: str, start: _dt.date = ALL_TIME[0],
                           end: _dt.date = ALL_TIME[1]) -> DataFrame:
    t = load_tables(spark, location)
    return followup.visits_without_booking(t.visits, t.appointments, start, end)


def record_first_appointment(spark: SparkSession, location: str) -> DataFrame:
    return followup.record_first_appointment(load_tables(spark, location).appointments)


def appointment_booker_name(spark: SparkSession, location: str) -> DataFrame:
    return followup.appointment_booker_name(load_tables(spark, location))


def appointment_record_doctor(spark: SparkSession, location: str) -> DataFrame:
    return followup.appointment_record_doctor(load_tables(spark, location))


def visit_max_assistant(spark: SparkSession, location: str) -> DataFrame:
    return followup.visit_max_assistant(load_tables(spark, location))


def visit_prescription_text(spark: SparkSession, location: str) -> DataFrame:
    return followup.visit_prescription_text(load_tables(spark, location))


def record_exam_reason(spark: SparkSession, location: str) -> DataFrame:
    return followup.record_exam_reason(load_tables(spark, location).exams)


def patient_result_link(spark: SparkSession, location: str) -> DataFrame:
    return visits.patient_result_link(load_tables(spark, location).visits)


def active_records(spark: SparkSession, location: str) -> DataFrame:
    return services.active_records(load_tables(spark, location).records)


def non_test_service_lines(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return services.non_test_service_lines(t.services, t.visits)


# -- periods, sources and exports -----------------------------------------------

def visits_in_period(spark: SparkSession, location: str, strategy: str = "month_to_date",
                     today: _dt.date | None = None) -> DataFrame:
    start, end = report_period_bounds(strategy, today or latest_admission_day(spark, location))
    v = load_tables(spark, location).visits
    return filter_period(v, "admitted_at", start, end).select("visit_id", day("admitted_at").alias("admission_date"))


def visit_date_batches(spark: SparkSession, location: str, start: _dt.date | None = None,
                       end: _dt.date | None = None, days: int = 5) -> DataFrame:
    check_slice_days(days)
    if start is None or end is None:
        start, end = admission_span(spark, location)
    v = filter_period(load_tables(spark, location).visits, "admitted_at", start, end)
    v = v.select("visit_id", day("admitted_at").alias("admission_date"))
    return assign_date_batch(v, "admission_date", start, end, days)


def source_key_audit(spark: SparkSession, location: str) -> DataFrame:
    return audits.source_key_audit(load_tables(spark, location))


def source_schema_check(spark: SparkSession, location: str) -> DataFrame:
    return audits.source_schema_check(spark, location)


def report_sql_for_period(spark: SparkSession, location: str, sql: str = DAILY_SERVICE_REVENUE_SQL,
                          start: _dt.date = ALL_TIME[0], end: _dt.date = ALL_TIME[1]) -> DataFrame:
    return sql_for_period(load_tables(spark, location), sql, start, end)


def dates_to_text(spark: SparkSession, location: str) -> DataFrame:
    return _dates_to_text(load_tables(spark, location).visits)


# -- loads ---------------------------------------------------------------------

def load_chunked(spark: SparkSession, location: str, rows_per_chunk: int = 1000,
                 start: _dt.date = ALL_TIME[0], end: _dt.date = ALL_TIME[1],
                 target: str | None = None) -> DataFrame:
    t = load_tables(spark, location)
    return targets.load_chunked(ledger.revenue_ledger(t, start, end), _target(spark, "load_chunked", target),
                                rows_per_chunk, together=["visit_id", "admission_date"])


def ledger_load_by_batch(spark: SparkSession, location: str, start: _dt.date | None = None,
                         end: _dt.date | None = None, days: int = 5, target: str | None = None) -> DataFrame:
    if start is None or end is None:
        start, end = admission_span(spark, location)
    return jobs.ledger_load_by_batch(load_tables(spark, location), start, end,
                                     _target(spark, "ledger_load_by_batch", target), days)


def payment_approval_load_by_batch(spark: SparkSession, location: str, start: _dt.date | None = None,
                                   end: _dt.date | None = None, days: int = 5,
                                   target: str | None = None) -> DataFrame:
    if start is None or end is None:
        start, end = admission_span(spark, location)
    return jobs.payment_approval_load_by_batch(load_tables(spark, location), start, end,
                                               _target(spark, "payment_approval_load_by_batch", target), days)


def ledger_append_today(spark: SparkSession, location: str, today: _dt.date | None = None,
                        target: str | None = None) -> DataFrame:
    today = today or latest_admission_day(spark, location)
    return jobs.ledger_append_today(load_tables(spark, location), today,
                                    _target(spark, "ledger_append_today", target))


def ledger_reload_previous_month(spark: SparkSession, location: str, today: _dt.date | None = None,
                                 target: str | None = None) -> DataFrame:
    today = today or latest_admission_day(spark, location)
    return jobs.ledger_reload_previous_month(load_tables(spark, location), today,
                                             _target(spark, "ledger_reload_previous_month", target))


def _last_month(spark: SparkSession, location: str, month: _dt.date | None) -> tuple[_dt.date, _dt.date]:
    """First and last day of ``month``, or of the last month that lies wholly in the tables."""
    after = month.replace(day=28) + _dt.timedelta(days=4) if month else latest_admission_day(spark, location) + _dt.timedelta(days=1)
    return report_period_bounds("previous_month", after)


def ledger_line_history(spark: SparkSession, location: str, month: _dt.date | None = None,
                        last_load: _dt.date | None = None) -> DataFrame:
    """The month's ledger as loaded on each day, by default up to two weeks after its end."""
    start, end = _last_month(spark, location, month)
    return history.ledger_line_history(load_tables(spark, location), start, last_load or end + _dt.timedelta(days=14))


def ledger_month_changes(spark: SparkSession, location: str, month: _dt.date | None = None,
                         first_load: _dt.date | None = None, last_load: _dt.date | None = None) -> DataFrame:
    """What changed in the month's ledger, by default in the two weeks after its end."""
    start, end = _last_month(spark, location, month)
    return history.ledger_month_changes(load_tables(spark, location), start, first_load or end,
                                        last_load or end + _dt.timedelta(days=14))


def sql_report_load(spark: SparkSession, location: str, sql: str = VALID_RECEIPTS_SQL,
                    today: _dt.date | None = None, target: str | None = None) -> DataFrame:
    """Start a report text's target afresh with last month, then add this month so far; returns the target's rows."""
    t = load_tables(spark, location)
    today = today or latest_admission_day(spark, location)
    path = _target(spark, "sql_report", target)
    jobs.load_sql_report(t, sql, today, path, jobs.ReportSettings("previous_month", "overwrite"))
    jobs.load_sql_report(t, sql, today, path, jobs.ReportSettings("month_to_date", "append"))
    return targets.read_target(spark, path)


def report_text_exports(spark: SparkSession, location: str, start: _dt.date = ALL_TIME[0],
                        end: _dt.date = ALL_TIME[1], targets_root: str | None = None) -> DataFrame:
    return jobs.export_text_reports(load_tables(spark, location), start, end,
                                    targets_root or work_path(spark, "targets/report_text_exports"))


# -- audits and management views ---------------------------------------------------

def invoice_discount_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    return audits.invoice_discount_reconciliation(load_tables(spark, location))


def ledger_excluded_lines(spark: SparkSession, location: str) -> DataFrame:
    return reconciliation.ledger_excluded_lines(load_tables(spark, location))


def unattributed_revenue(spark: SparkSession, location: str, start: _dt.date = ALL_TIME[0],
                         end: _dt.date = ALL_TIME[1]) -> DataFrame:
    return reconciliation.unattributed_revenue(load_tables(spark, location), start, end)


def appointment_outcomes(spark: SparkSession, location: str, as_of: _dt.date | None = None,
                         grace_days: int = 7) -> DataFrame:
    as_of = as_of or latest_admission_day(spark, location)
    return patients.appointment_outcomes(load_tables(spark, location), as_of, grace_days)


def patient_segments(spark: SparkSession, location: str, as_of: _dt.date | None = None) -> DataFrame:
    as_of = as_of or latest_admission_day(spark, location)
    return patients.patient_segments(load_tables(spark, location), as_of)


def patient_return_scores(spark: SparkSession, location: str, as_of: _dt.date | None = None) -> DataFrame:
    as_of = as_of or latest_admission_day(spark, location)
    return patients.patient_return_scores(load_tables(spark, location), as_of)


def owner_interval_overlap_audit(spark: SparkSession, location: str) -> DataFrame:
    return audits.owner_interval_overlap_audit(load_tables(spark, location).referrer_owners)


def referrer_owner_gaps(spark: SparkSession, location: str) -> DataFrame:
    return audits.referrer_owner_gaps(load_tables(spark, location).referrer_owners)


def same_day_reception_duplicates(spark: SparkSession, location: str) -> DataFrame:
    return audits.same_day_reception_duplicates(load_tables(spark, location).receptions)


def daily_revenue_by_category(spark: SparkSession, location: str, start: _dt.date = ALL_TIME[0],
                              end: _dt.date = ALL_TIME[1]) -> DataFrame:
    return analytics.daily_revenue_by_category(load_tables(spark, location), start, end)


def monthly_revenue_by_salesperson(spark: SparkSession, location: str, start: _dt.date = ALL_TIME[0],
                                   end: _dt.date = ALL_TIME[1]) -> DataFrame:
    return analytics.monthly_revenue_by_salesperson(load_tables(spark, location), start, end)


def commission_statement(spark: SparkSession, location: str, start: _dt.date = ALL_TIME[0],
                         end: _dt.date = ALL_TIME[1]) -> DataFrame:
    return analytics.commission_statement(load_tables(spark, location), start, end)


def medicines_dispensed_together(spark: SparkSession, location: str, min_support: float = 0.005,
                                 min_confidence: float = 0.2) -> DataFrame:
    return analytics.medicines_dispensed_together(load_tables(spark, location), min_support, min_confidence)


def followup_calls_by_person(spark: SparkSession, location: str, start: _dt.date = ALL_TIME[0],
                             end: _dt.date = ALL_TIME[1]) -> DataFrame:
    return persons.followup_calls_by_person(load_tables(spark, location), start, end)


def monthly_revenue_by_specialty(spark: SparkSession, location: str, start: _dt.date = ALL_TIME[0],
                                 end: _dt.date = ALL_TIME[1]) -> DataFrame:
    return analytics.monthly_revenue_by_specialty(load_tables(spark, location), start, end)


def top_services_by_revenue_month(spark: SparkSession, location: str, start: _dt.date = ALL_TIME[0],
                                  end: _dt.date = ALL_TIME[1], k: int = 10) -> DataFrame:
    return analytics.top_services_by_revenue_month(load_tables(spark, location), start, end, k)


def pending_approval_backlog(spark: SparkSession, location: str, as_of: _dt.date | None = None) -> DataFrame:
    as_of = as_of or latest_admission_day(spark, location)
    return analytics.pending_approval_backlog(load_tables(spark, location), as_of)


def revenue_by_referrer_group_month(spark: SparkSession, location: str, start: _dt.date = ALL_TIME[0],
                                    end: _dt.date = ALL_TIME[1]) -> DataFrame:
    return analytics.revenue_by_referrer_group_month(load_tables(spark, location), start, end)


def retail_medicine_daily_sales(spark: SparkSession, location: str) -> DataFrame:
    return analytics.retail_medicine_daily_sales(load_tables(spark, location))


def followup_cohort_counts(spark: SparkSession, location: str, start: _dt.date = ALL_TIME[0],
                           end: _dt.date = ALL_TIME[1]) -> DataFrame:
    return followup.followup_cohort_counts(load_tables(spark, location), start, end)


def approx_distinct_patients_by_month(spark: SparkSession, location: str) -> DataFrame:
    return approximate.approx_distinct_patients_by_month(load_tables(spark, location))


def approx_line_revenue_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return approximate.approx_line_revenue_quantiles(load_tables(spark, location))


def approx_top_referrers(spark: SparkSession, location: str) -> DataFrame:
    return approximate.approx_top_referrers(load_tables(spark, location).services)


# -- streams -------------------------------------------------------------------

def _stream_paths(spark: SparkSession, name: str, target: str | None, checkpoint: str | None):
    base = work_path(spark, f"streams/{name}")
    return target or f"{base}/sink", checkpoint or f"{base}/checkpoint"


def _table_glob(location: str, name: str) -> str:
    """A glob naming a table's files, usable as a stream source for a one-file table."""
    return f"{location.rstrip('/')}/{name}.parq*"


def daily_revenue_stream(spark: SparkSession, location: str, source: str | None = None,
                         target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    from .streaming import jobs as stream_jobs
    sink, ckpt = _stream_paths(spark, "daily_revenue_stream", target, checkpoint)
    return stream_jobs.daily_revenue_stream(spark, source or _table_glob(location, "services"), sink, ckpt)


def booking_counts_stream(spark: SparkSession, location: str, source: str | None = None,
                          target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    from .streaming import jobs as stream_jobs
    sink, ckpt = _stream_paths(spark, "booking_counts_stream", target, checkpoint)
    return stream_jobs.booking_counts_stream(spark, source or _table_glob(location, "appointments"), sink, ckpt)


def service_lines_stream(spark: SparkSession, location: str, source: str | None = None,
                         target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    from .streaming import jobs as stream_jobs
    sink, ckpt = _stream_paths(spark, "service_lines_stream", target, checkpoint)
    return stream_jobs.service_lines_stream(load_tables(spark, location),
                                            source or _table_glob(location, "services"), sink, ckpt)

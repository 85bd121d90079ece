"""Follow-up call list: patients to call back after a visit.

Two cohorts per period: patients whose follow-up appointment was created in
the period (booked), and patients seen in the period who got none (unbooked).
Both keep only contactable patients who did not come for a health check, and
carry contact, diagnosis, advice, prescription and booking details.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import labels as L
from ..functions.expressions import day, plain_number, result_link
from ..functions.periods import in_period
from ..operators.aggregates import agg_distinct_text
from ..operators.joins import bounded_broadcast, join_anti, join_semi, lookup_unique
from ..operators.windows import first_per_group
from ..sources.tables import Tables
from . import codes, visits

FOLLOWUP_COLUMNS = (
    "visit_date", "discharge_date", "room", "doctor", "assistant", "visit_id", "patient_code",
    "referrer_name", "referrer_group", "patient_name", "sex", "birth_year", "phone", "address",
    "other_diagnosis", "main_diagnosis", "segment_code", "segment_name", "appointment_date", "advice",
    "booked_by_id", "booked_by", "test_summary", "prescription", "visit_reason", "result_link")


def record_first_appointment(appointments: DataFrame) -> DataFrame:
    """The earliest entered appointment (smallest id) of each record."""
    first = first_per_group(appointments.select("record_id", "appointment_id", "created_by", "due_at"),
                            ["record_id"], [F.col("appointment_id").asc()])
    return first.select("record_id", "appointment_id", "created_by", day("due_at").alias("due_date"))


def appointment_booker_name(t: Tables) -> DataFrame:
    staff = codes.names(t, "staff", "booked_by_id", "booked_by")
    return (t.appointments.select("appointment_id", F.col("created_by").alias("booked_by_id"))
            .join(staff, "booked_by_id", "left").select("appointment_id", "booked_by_id", "booked_by"))


def record_assistants(records: DataFrame) -> DataFrame:
    """Assistant of each record for single-value look-ups; a repeated record id fails the job."""
    return lookup_unique(records.select("record_id", "assistant_id"), "record_id")


def appointment_record_doctor(t: Tables) -> DataFrame:
    staff = codes.names(t, "staff", "assistant_id", "doctor")
    return (t.appointments.select("appointment_id", "record_id")
            .join(record_assistants(t.records), "record_id", "left")
            .join(staff, "assistant_id", "left")
            .select("appointment_id", "assistant_id", "doctor"))


def visit_max_assistant(t: Tables) -> DataFrame:
    staff = codes.names(t, "staff", "assistant_id", "assistant")
    return (t.treatments.groupBy("visit_id").agg(F.max("assistant_id").alias("assistant_id"))
            .join(staff, "assistant_id", "left").select("visit_id", "assistant_id", "assistant"))


def prescription_items(services: DataFrame, medicines: DataFrame) -> DataFrame:
    """(visit_id, item text) of complete, positive-quantity prescription lines.

    Medicine names are de-duplicated per item before the join, so an item
    sold on many bills does not multiply the prescription lines.
    """
    lines = (services.filter(F.col("drug_master_id").isNotNull() & F.col("drug_usage").isNotNull()
                             & F.col("drug_route").isNotNull() & (F.col("drug_quantity") > 0))
             .select("visit_id", "item_id", "drug_quantity", "drug_usage", "drug_route"))
    names = medicines.filter(F.col("item_name").isNotNull()).select("item_id", "item_name").distinct()
    text = F.concat(F.col("item_name"), F.lit(": "), plain_number("drug_quantity"),
                    F.lit(f" {L.TABLET_WORD} "), F.col("drug_usage"), F.lit(" ("), F.col("drug_route"),
                    F.lit(")"))
    return lines.join(names, "item_id", "inner").select("visit_id", text.alias("item"))


def visit_prescription_text(t: Tables) -> DataFrame:
    per_visit = agg_distinct_text(prescription_items(t.services, t.medicines), "visit_id", "item", "; ",
                                  "prescription")
    return t.visits.select("visit_id").join(per_visit, "visit_id", "left")


def record_exam_reason(exams: DataFrame) -> DataFrame:
    first = first_per_group(exams.select("record_id", "exam_id", "reason"), ["record_id"],
                            [F.col("exam_id").asc()])
    return first.select("record_id", "reason")


def visits_without_booking(visits_df: DataFrame, appointments: DataFrame, start: _dt.date,
                           end: _dt.date) -> DataFrame:
    booked = appointments.filter(in_period("created_at", start, end)).select("visit_id")
    return join_anti(visits_df.select("visit_id"), booked, "visit_id")


def _callable_visits(t: Tables) -> DataFrame:
    """Visits to call: usable phone, not a health check; with the per-visit columns both cohorts print."""
    v = visits.contactable(t.visits)
    v = visits.with_referrer(t, v)
    diag = visits.diagnosis_columns()
    v = (v.withColumn("main_diagnosis", diag["main_diagnosis"])
          .withColumn("other_diagnosis", diag["other_diagnosis"])
          .filter(visits.not_health_check()))
    v = visits.with_catalog_address(t, v)
    dates = visits.sentinel_date_columns()
    v = v.select(
        "visit_id", "exam_record_id", "exam_room_id", "admitted_at", "patient_code", "patient_name",
        "birth_year", "phone", "referrer_name", "referrer_group", "main_diagnosis", "other_diagnosis",
        day("admitted_at").alias("visit_date"),
        visits.discharge_column().alias("booked_discharge_date"),
        dates["discharge_date_plain"].alias("unbooked_discharge_date"),
        visits.label_columns()["sex_followup"].alias("sex"),
        visits.address_booked().alias("booked_address"),
        visits.address_unbooked().alias("unbooked_address"),
        result_link("patient_id").alias("result_link"))
    return v


def _with_visit_details(t: Tables, v: DataFrame, ids: DataFrame) -> DataFrame:
    """Add assistant, prescription, exam reason and the exam record's first booking.

    ``t.visits`` and ``ids`` hold only the visits of the call list.  Treatments,
    lines, exams and appointments are cut to them (semi joins) before they
    aggregate, so a one-month call list does not aggregate all history.
    """
    staff = codes.names(t, "staff", "_sid", "_sname")
    exam_records = t.visits.select(F.col("exam_record_id").alias("record_id"))
    assistant = (join_semi(t.treatments, ids, "visit_id")
                 .groupBy("visit_id").agg(F.max("assistant_id").alias("_aid"))
                 .join(staff.withColumnRenamed("_sid", "_aid").withColumnRenamed("_sname", "assistant"),
                       "_aid", "left")
                 .select("visit_id", "assistant"))
    items = prescription_items(join_semi(t.services, ids, "visit_id"), t.medicines)
    prescription = agg_distinct_text(items, "visit_id", "item", "; ", "prescription")
    reason = (record_exam_reason(join_semi(t.exams, exam_records, "record_id"))
              .withColumnRenamed("record_id", "exam_record_id").withColumnRenamed("reason", "visit_reason"))
    first_booking = (record_first_appointment(join_semi(t.appointments, exam_records, "record_id"))
                     .select(F.col("record_id").alias("exam_record_id"),
                             F.col("created_by").alias("first_booker_id"),
                             F.col("due_date").alias("first_due_date"))
                     .join(staff.withColumnRenamed("_sid", "first_booker_id")
                           .withColumnRenamed("_sname", "first_booker"), "first_booker_id", "left"))
    return (v.join(assistant, "visit_id", "left")
             .join(prescription, "visit_id", "left")
             .join(reason, "exam_record_id", "left")
             .join(first_booking, "exam_record_id", "left"))


def _without_visit_details(v: DataFrame) -> DataFrame:
    """NULL for what :func:`_with_visit_details` adds: the same on all rows of a visit, so it tells no two rows apart."""
    same = {"assistant": "string", "prescription": "string", "visit_reason": "string", "first_booker_id": "bigint",
            "first_booker": "string", "first_due_date": "date"}
    return v.select("*", *[F.lit(None).cast(kind).alias(c) for c, kind in same.items()])


def _booked_calls(t: Tables, start: _dt.date, end: _dt.date) -> DataFrame:
    """One call per appointment created in the period."""
    return (t.appointments.filter(in_period("created_at", start, end))
            .select("visit_id", "record_id", "room_id", "due_at", "created_by", F.lit(True).alias("is_booked")))


def _unbooked_calls(t: Tables, start: _dt.date, end: _dt.date) -> DataFrame:
    """One call per visit admitted in the period for which no appointment was created in it."""
    seen = t.visits.filter(in_period("admitted_at", start, end))
    return join_anti(seen, _booked_calls(t, start, end).select("visit_id"), "visit_id").select(
        "visit_id", F.col("exam_record_id").alias("record_id"), F.col("exam_room_id").alias("room_id"),
        F.lit(None).cast("timestamp_ntz").alias("due_at"), F.lit(None).cast("bigint").alias("created_by"),
        F.lit(False).alias("is_booked"))


def _call_rows(t: Tables, calls: DataFrame, details: bool = True) -> DataFrame:
    """The call list's columns, and ``is_booked``, for the calls whose patient is to be called.

    Everything per visit is built from the visits that the calls name, once
    for both cohorts.
    """
    ids = calls.select("visit_id").distinct()
    ids = bounded_broadcast(ids, ids.count())
    called = t.replace(visits=join_semi(t.visits, ids, "visit_id"))
    v = _callable_visits(called)
    v = _with_visit_details(called, v, ids) if details else _without_visit_details(v)
    own = join_semi(t.records, calls.select("record_id"), "record_id")
    records = own.select("record_id", "status", "advice", "test_summary")
    doctor = (record_assistants(own).join(codes.names(t, "staff", "assistant_id", "doctor"), "assistant_id", "left")
              .select("record_id", "doctor"))
    rows = (calls.join(v, "visit_id", "inner").join(codes.names(t, "room", "room_id", "room"), "room_id", "left")
            .join(records, "record_id", "left").join(doctor, "record_id", "left"))
    booked = F.col("is_booked")
    rows = rows.filter(booked | ~F.col("status").eqNullSafe(L.CANCELLED_RECORD_STATUS))
    chosen = {"discharge_date": ("booked_discharge_date", "unbooked_discharge_date"),
              "address": ("booked_address", "unbooked_address"),
              "appointment_date": (day("due_at"), "first_due_date"),
              "booked_by_id": ("created_by", "first_booker_id")}
    rows = rows.select("*", F.col("first_booker").alias("booked_by"), *[
        F.when(booked, a if isinstance(a, Column) else F.col(a)).otherwise(F.col(b)).alias(c) for c, (a, b) in chosen.items()])
    return rows.select(
        *[F.lit(None).cast("string").alias(c) if c in ("segment_code", "segment_name") else F.col(c)
          for c in FOLLOWUP_COLUMNS], "is_booked").distinct()


def followup_booked(t: Tables, start: _dt.date, end: _dt.date) -> DataFrame:
    """Appointments created in [start, end], one distinct row per booking detail."""
    return _call_rows(t, _booked_calls(t, start, end)).drop("is_booked")


def followup_unbooked(t: Tables, start: _dt.date, end: _dt.date) -> DataFrame:
    """Visits admitted in [start, end] without an appointment created in the period."""
    return _call_rows(t, _unbooked_calls(t, start, end)).drop("is_booked")


def followup_list(t: Tables, start: _dt.date, end: _dt.date) -> DataFrame:
    """Both cohorts, sorted by visit date then visit id (NULLs last)."""
    both = _booked_calls(t, start, end).unionByName(_unbooked_calls(t, start, end))
    return (_call_rows(t, both).drop("is_booked")
            .orderBy(F.col("visit_date").asc_nulls_last(), F.col("visit_id").asc_nulls_last()))


def followup_cohort_counts(t: Tables, start: _dt.date, end: _dt.date) -> DataFrame:
    """Rows and visits of each cohort per visit date."""
    both = _booked_calls(t, start, end).unionByName(_unbooked_calls(t, start, end))
    cohort = F.when(F.col("is_booked"), F.lit("booked")).otherwise(F.lit("unbooked"))
    return (_call_rows(t, both, details=False).groupBy(cohort.alias("cohort"), "visit_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("visit_id").alias("visits")))

"""Per-visit facts: labels, dates, address, diagnosis, contact and specialty."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import labels as L
from ..functions.expressions import (code_text, date_lit, day, decode, join_text, ledger_discharge_date,
                                     null_if_days, result_link)
from ..operators.aggregates import any_flags, first_label
from ..operators.filters import contains_ignore_case, equals_ignore_case
from ..sources.tables import Tables
from . import codes


def care_type(visit_type) -> Column:
    return F.when(visit_type == 1, F.lit(L.OUTPATIENT)).otherwise(F.lit(L.INPATIENT))


def label_columns() -> dict[str, Column]:
    return {
        "care_type": care_type(F.col("visit_type")),
        "visit_payer": decode("payer_type", {L.INSURED_VISIT_PAYER: L.INSURED}, L.SELF_PAID),
        "sex_ledger": decode("sex", {2: L.FEMALE}, L.MALE),
        "sex_followup": decode("sex", {1: L.MALE, 2: L.FEMALE}, ""),
        "paid_state": decode("is_paid", {1: L.PAID}, L.UNPAID),
        "approved_state": decode("is_approved", {1: L.PAID}, L.UNPAID),
    }


def visit_code_labels(visits: DataFrame) -> DataFrame:
    return visits.select("visit_id", *[c.alias(n) for n, c in label_columns().items()])


def sentinel_date_columns() -> dict[str, Column]:
    both = [L.NOT_YET_DAY, L.NOT_YET_DAY_2001]
    return {
        "approval_date": null_if_days(day("approved_at"), both),
        "approval_discharge_date": null_if_days(day("discharged_at"), both),
        "discharge_date_plain": null_if_days(day("discharged_at"), [L.NOT_YET_DAY]),
    }


def visit_sentinel_dates(visits: DataFrame) -> DataFrame:
    return visits.select("visit_id", *[c.alias(n) for n, c in sentinel_date_columns().items()])


def real_patient() -> Column:
    """False for the test patients of the source system (name holds TEST, in capitals); NULL without a name."""
    return ~F.col("patient_name").contains("TEST")


def discharge_column() -> Column:
    return ledger_discharge_date("approved_at", "discharged_at", "cost_updated_at", "is_paid")


def visit_discharge_date(visits: DataFrame) -> DataFrame:
    return visits.select("visit_id", discharge_column().alias("ledger_discharge_date"))


def address_ledger() -> Column:
    return join_text(", ", ["ward_name", "district_name", "province_name"])


def with_catalog_address(t: Tables, visits: DataFrame) -> DataFrame:
    """Add ward, district and province names from the catalog."""
    return (visits
            .join(codes.names(t, "ward", "ward_id", "_ward"), "ward_id", "left")
            .join(codes.names(t, "district", "district_id", "_district"), "district_id", "left")
            .join(codes.names(t, "province", "province_id", "_province"), "province_id", "left"))


def address_booked() -> Column:
    return join_text("-", ["_ward", "_district", "_province"], keep_empty=True)


def address_unbooked() -> Column:
    return join_text(", ", ["_ward", "_district", "_province"])


def visit_address_text(t: Tables) -> DataFrame:
    return with_catalog_address(t, t.visits).select(
        "visit_id", address_ledger().alias("address_ledger"),
        address_booked().alias("address_booked"), address_unbooked().alias("address_unbooked"))


def diagnosis_columns() -> dict[str, Column]:
    return {"main_diagnosis": code_text("main_icd10", "main_diagnosis"),
            "other_diagnosis": code_text("other_icd10", "other_diagnosis")}


def visit_diagnosis_text(visits: DataFrame) -> DataFrame:
    return visits.select("visit_id", *[c.alias(n) for n, c in diagnosis_columns().items()])


def contactable(df: DataFrame) -> DataFrame:
    """Rows whose phone is non-NULL and not blank after trimming spaces."""
    return df.filter(F.trim(F.col("phone")) != "")


def contactable_visits(visits: DataFrame) -> DataFrame:
    return contactable(visits).select("visit_id", "phone")


def not_health_check(group_col: str = "referrer_group", diagnosis_col: str = "main_diagnosis") -> Column:
    """True for visits that are not health checks; NULL group or diagnosis gives false."""
    return F.coalesce(~contains_ignore_case(group_col, L.HEALTH_CHECK_GROUP)
                      & ~equals_ignore_case(diagnosis_col, L.HEALTH_CHECK_DIAGNOSIS), F.lit(False))


def with_referrer(t: Tables, visits: DataFrame) -> DataFrame:
    refs = codes.referrers(t).select("referrer_id", "referrer_code", "referrer_name",
                                     F.col("group_name").alias("referrer_group"))
    return visits.join(refs, on="referrer_id", how="left")


def non_health_check_visits(t: Tables) -> DataFrame:
    v = with_referrer(t, t.visits).withColumn("main_diagnosis", diagnosis_columns()["main_diagnosis"])
    return v.filter(not_health_check()).select("visit_id", "referrer_group", "main_diagnosis")


def patient_result_link(visits: DataFrame, base_url: str = L.RESULT_LINK_BASE) -> DataFrame:
    return visits.select("visit_id", result_link("patient_id", base_url).alias("result_link"))


# -- specialty -------------------------------------------------------------

def in_gastro_room(df: DataFrame) -> Column:
    rooms = list(L.GASTRO_ROOMS)
    return df["performing_room_id"].isin(rooms) | df["room_id"].isin(rooms)


def ledger_specialty_flags(services: DataFrame) -> DataFrame:
    """Per visit: any surgery code, any outpatient-surgery subgroup line, any gastro room.

    Reads every line of the visit over all history, whatever its quantity.
    The outpatient-surgery date test needs the admission day and is applied
    by the caller; here it is the subgroup flag.
    """
    return any_flags(services, "visit_id", {
        "has_surgery": F.col("item_code").isin(list(L.SURGERY_CODES)),
        "has_os_subgroup": F.col("subgroup_id") == L.OUTPATIENT_SURGERY_SUBGROUP,
        "has_gastro": in_gastro_room(services),
    })


def ledger_specialty_columns(admission_day: Column, visit_type: Column) -> dict[str, Column]:
    flags = {
        "S": F.col("has_surgery"),
        "O": F.col("has_os_subgroup") & (admission_day >= date_lit(L.OUTPATIENT_SURGERY_FROM)),
        "I": visit_type == L.INPATIENT_VISIT_TYPE,
        "G": F.col("has_gastro"),
    }
    labels = {"S": L.SURGERY, "O": L.OUTPATIENT_SURGERY, "I": L.INPATIENT_SPECIALTY, "G": L.GASTRO}
    return {
        "service_specialty": first_label([(flags[k], labels[k]) for k in "SOIG"], L.GENERAL),
        "medicine_specialty": first_label([(flags[k], labels[k]) for k in "ISOG"], L.GENERAL),
    }


def visit_specialty_ledger(visits: DataFrame, services: DataFrame) -> DataFrame:
    v = visits.select("visit_id", "admitted_at", "visit_type").join(
        ledger_specialty_flags(services.filter(F.col("visit_id").isNotNull())), "visit_id", "left")
    cols = ledger_specialty_columns(day("admitted_at"), F.col("visit_type"))
    return v.select("visit_id", *[c.alias(n) for n, c in cols.items()])


def visit_specialty_approval(visits: DataFrame, services: DataFrame,
                             medicine_bills: DataFrame) -> DataFrame:
    """Approval specialty per visit, plus one row for retail sales (visit 0)."""
    svc = any_flags(services.filter(F.col("visit_id").isNotNull()), "visit_id",
                    {"svc_gastro": in_gastro_room(services)})
    bills = any_flags(medicine_bills.filter(F.col("visit_id").isNotNull()), "visit_id",
                      {"bill_gastro": in_gastro_room(medicine_bills)})
    base = visits.select("visit_id", "visit_type").unionByName(
        visits.sparkSession.range(1).select(F.lit(L.RETAIL_VISIT_ID).cast("bigint").alias("visit_id"),
                                            F.lit(None).cast("int").alias("visit_type")))
    inpatient = F.coalesce(F.col("visit_type") == L.INPATIENT_VISIT_TYPE, F.lit(False))
    v = base.join(svc, "visit_id", "left").join(bills, "visit_id", "left")
    return v.select(
        "visit_id",
        first_label([(inpatient, L.INPATIENT_SPECIALTY), ("svc_gastro", L.GASTRO)], L.GENERAL)
        .alias("service_specialty"),
        first_label([(inpatient, L.INPATIENT_SPECIALTY), ("bill_gastro", L.GASTRO)], L.GENERAL)
        .alias("medicine_specialty"))

"""Declared schemas of the source tables.

Types follow one rule: ``*_id`` and ``id`` are bigint; ``birth_year``, codes
and 0/1 flags are int; ``*_at`` are timestamps without zone; money and
quantities are decimal(18,2); ``valid_from`` and ``valid_to`` are dates; the
rest is text.  A table read with another type fails instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql.types import (DataType, DateType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
TS = TimestampNTZType()
MONEY = DecimalType(18, 2)
DATE = DateType()


def _struct(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


TABLES: dict[str, StructType] = {
    "visits": _struct(
        ("visit_id", BIGINT), ("patient_id", BIGINT), ("patient_code", TEXT),
        ("patient_name", TEXT), ("birth_year", INT), ("sex", INT), ("phone", TEXT),
        ("ward_name", TEXT), ("district_name", TEXT), ("province_name", TEXT),
        ("ward_id", BIGINT), ("district_id", BIGINT), ("province_id", BIGINT),
        ("referrer_id", BIGINT), ("exam_record_id", BIGINT), ("exam_room_id", BIGINT),
        ("admitted_at", TS), ("discharged_at", TS), ("approved_at", TS),
        ("cost_updated_at", TS), ("visit_type", INT), ("payer_type", INT),
        ("is_paid", INT), ("is_approved", INT), ("main_icd10", TEXT),
        ("main_diagnosis", TEXT), ("other_icd10", TEXT), ("other_diagnosis", TEXT)),
    "services": _struct(
        ("line_id", BIGINT), ("visit_id", BIGINT), ("record_id", BIGINT),
        ("invoice_id", BIGINT), ("referrer_id", BIGINT), ("item_id", BIGINT),
        ("group_id", BIGINT), ("subgroup_id", BIGINT), ("room_id", BIGINT),
        ("performing_room_id", BIGINT), ("performing_department_id", BIGINT),
        ("performer_id", BIGINT), ("performed_at", TS), ("item_code", TEXT),
        ("item_name", TEXT), ("payer_type", INT), ("quantity", MONEY),
        ("discount_reason", TEXT), ("total", MONEY), ("other_source", MONEY),
        ("patient_amount", MONEY), ("insurer_pay", MONEY), ("copay", MONEY),
        ("self_pay", MONEY), ("drug_master_id", BIGINT), ("drug_quantity", MONEY),
        ("drug_usage", TEXT), ("drug_route", TEXT)),
    "treatments": _struct(
        ("treatment_id", BIGINT), ("record_id", BIGINT), ("visit_id", BIGINT),
        ("treated_at", TS), ("request_text", TEXT), ("room_id", BIGINT),
        ("performing_room_id", BIGINT), ("department_id", BIGINT),
        ("performing_department_id", BIGINT), ("performer_id", BIGINT),
        ("assistant_id", BIGINT)),
    "records": _struct(
        ("record_id", BIGINT), ("visit_id", BIGINT), ("status", INT),
        ("discharge_type", INT), ("assistant_id", BIGINT), ("advice", TEXT),
        ("test_summary", TEXT)),
    "invoices": _struct(
        ("invoice_id", BIGINT), ("visit_id", BIGINT), ("invoice_type", INT),
        ("is_void", INT), ("amount", MONEY), ("discount", MONEY), ("invoiced_at", TS)),
    "receptions": _struct(
        ("reception_id", BIGINT), ("visit_id", BIGINT), ("received_at", TS)),
    "medicine_bills": _struct(
        ("bill_id", BIGINT), ("visit_id", BIGINT), ("treatment_id", BIGINT),
        ("is_void", INT), ("billed_at", TS), ("cashiered_at", TS),
        ("finished_at", TS), ("room_id", BIGINT), ("performing_room_id", BIGINT)),
    "medicines": _struct(
        ("line_id", BIGINT), ("bill_id", BIGINT), ("item_id", BIGINT),
        ("item_code", TEXT), ("item_name", TEXT), ("price", MONEY), ("quantity", MONEY)),
    "appointments": _struct(
        ("appointment_id", BIGINT), ("visit_id", BIGINT), ("record_id", BIGINT),
        ("room_id", BIGINT), ("due_at", TS), ("created_at", TS), ("created_by", BIGINT)),
    "exams": _struct(
        ("exam_id", BIGINT), ("record_id", BIGINT), ("reason", TEXT)),
    "referrer_owners": _struct(
        ("referrer_code", TEXT), ("referrer_name", TEXT), ("group_name", TEXT),
        ("salesperson", TEXT), ("valid_from", DATE), ("valid_to", DATE)),
    "catalog": _struct(
        ("kind", TEXT), ("id", BIGINT), ("code", TEXT), ("name", TEXT),
        ("parent_id", BIGINT)),
}

# Logs beside the tables: when each service line reached the source system, and
# how the payment and approval fields of a visit changed.
CHANGE_LOGS: dict[str, StructType] = {
    "service_arrivals": _struct(("line_id", BIGINT), ("arrived_at", TS)),
    "visit_states": _struct(
        ("change_id", BIGINT), ("visit_id", BIGINT), ("changed_at", TS), ("discharged_at", TS),
        ("approved_at", TS), ("cost_updated_at", TS), ("is_paid", INT), ("is_approved", INT)),
}

# Columns that identify a row of each table, for audits.  The first column,
# except where a table has no single key.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    name: (schema.fields[0].name,) for name, schema in TABLES.items()
}
TABLE_KEYS["catalog"] = ("kind", "id")
TABLE_KEYS["referrer_owners"] = ("referrer_code", "group_name", "valid_from")

# Fixed-size code lists: they do not grow with the fact tables.
DIMENSION_TABLES = ("catalog", "referrer_owners")

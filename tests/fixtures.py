"""Small hand-made source tables for edge-case tests.

All rows here are made up for the tests: names, phones and amounts are
invented and describe no real patient.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from wardtally.schemas import TABLES
from wardtally.sources.tables import Tables

D = Decimal
NOT_YET = dt.datetime(1, 1, 1)


def ts(y, m, d, h=9, mi=0):
    return dt.datetime(y, m, d, h, mi)


def frame(spark, name, rows):
    schema = TABLES[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


CATALOG = [
    {"kind": "room", "id": 1, "code": "R1", "name": "Phòng khám 1"},
    {"kind": "room", "id": 2, "code": "R2", "name": "Phòng mổ 2"},
    {"kind": "room", "id": 65, "code": "R65", "name": "Nội soi 65"},
    {"kind": "department", "id": 1, "code": "K1", "name": "Khoa 1"},
    {"kind": "department", "id": 2, "code": "K2", "name": "Khoa 2"},
    {"kind": "staff", "id": 7, "code": "S7", "name": "BS. Bảy"},
    {"kind": "staff", "id": 8, "code": "S8", "name": "BS. Tám"},
    {"kind": "service_group", "id": 3, "code": "N03", "name": "Xét nghiệm"},
    {"kind": "service_group", "id": 7, "code": "N07", "name": "Thuốc"},
    {"kind": "service_subgroup", "id": 31, "code": "SG31", "name": None, "parent_id": 3},
    {"kind": "referrer_group", "id": 1, "code": "G1", "name": "Phòng khám đối tác"},
    {"kind": "referrer_group", "id": 2, "code": "G2", "name": "KHÁM SỨC KHỎE công ty"},
    {"kind": "referrer", "id": 100, "code": "NGT1", "name": "Nguồn 1", "parent_id": 1},
    {"kind": "referrer", "id": 200, "code": "NGT2", "name": "Nguồn 2", "parent_id": 2},
]


def visit(visit_id, **kw):
    row = {"visit_id": visit_id, "patient_id": visit_id * 10, "patient_code": f"BN{visit_id:012d}",
           "patient_name": "NGUYỄN VĂN A", "sex": 1, "phone": "0900000000", "visit_type": 1,
           "payer_type": 2, "is_paid": 1, "is_approved": 0, "referrer_id": 100,
           "admitted_at": ts(2025, 3, 10), "discharged_at": ts(2025, 3, 11),
           "approved_at": ts(2025, 3, 12), "cost_updated_at": ts(2025, 3, 13),
           "exam_record_id": visit_id * 100, "exam_room_id": 1,
           "main_icd10": "K29.7", "main_diagnosis": "Viêm dạ dày"}
    row.update(kw)
    return row


def service(line_id, visit_id, **kw):
    row = {"line_id": line_id, "visit_id": visit_id, "record_id": (visit_id or 0) * 100 + line_id % 100, "item_id": 1,
           "group_id": 3, "subgroup_id": 31, "room_id": 1, "performing_room_id": 2,
           "performing_department_id": 2, "performer_id": 8, "performed_at": ts(2025, 3, 10, 10),
           "item_code": "XN_1", "item_name": "Xét nghiệm 1", "payer_type": 1, "quantity": D("1.00"),
           "total": D("100.00"), "other_source": D("10.00"), "patient_amount": D("60.00"),
           "insurer_pay": D("0.00"), "copay": D("0.00"), "self_pay": D("90.00"), "referrer_id": 100}
    row.update(kw)
    return row


def make_tables(spark, **tables) -> Tables:
    base = {name: [] for name in TABLES}
    base["catalog"] = CATALOG
    base.update(tables)
    frames = {name: frame(spark, name, rows) for name, rows in base.items()}
    return Tables(spark, "unused", frames)

import datetime as dt

import pytest

from wardtally.functions import labels as L
from wardtally.plans import approval, followup, ledger, medicines, services, treatments, visits

from .fixtures import NOT_YET, D, make_tables, service, ts, visit

MARCH = (dt.date(2025, 3, 1), dt.date(2025, 3, 31))


def _one(df, **where):
    rows = df.collect()
    rows = [r for r in rows if all(getattr(r, k) == v for k, v in where.items())]
    assert len(rows) == 1, rows
    return rows[0]


def test_discount_proration_cases(spark):
    t = make_tables(
        spark,
        visits=[visit(1)],
        services=[service(1, 1, invoice_id=10), service(2, 1, invoice_id=11), service(3, 1, invoice_id=12),
                  service(4, 1, invoice_id=None), service(5, 1, invoice_id=13)],
        invoices=[{"invoice_id": 10, "visit_id": 1, "invoice_type": 1, "is_void": 0,
                   "amount": D("120.00"), "discount": D("20.00")},
                  {"invoice_id": 11, "visit_id": 1, "invoice_type": 1, "is_void": 1,
                   "amount": D("120.00"), "discount": D("20.00")},
                  {"invoice_id": 12, "visit_id": 1, "invoice_type": 1, "is_void": 0,
                   "amount": D("0.00"), "discount": D("20.00")},
                  {"invoice_id": 13, "visit_id": 1, "invoice_type": 3, "is_void": 0,
                   "amount": D("120.00"), "discount": D("20.00")}])
    p = services.invoice_discount_proration(t.services, t.invoices)
    assert _one(p, line_id=1).share == pytest.approx(10.0)
    assert _one(p, line_id=1).revenue == pytest.approx(80.0)
    for line in (2, 3, 4, 5):
        assert _one(p, line_id=line).share == 0.0
        assert _one(p, line_id=line).revenue == pytest.approx(90.0)
    lines = ledger.service_revenue_lines(t)
    assert _one(lines, line_id=1).revenue == pytest.approx(80.0)
    assert _one(lines, line_id=1).patient_pay == pytest.approx(80.0)


def test_first_treatment_prefers_null_request_text(spark):
    when = ts(2025, 3, 10, 8)
    t = make_tables(spark, treatments=[
        {"treatment_id": 1, "record_id": 5, "visit_id": 1, "treated_at": when, "request_text": "abc",
         "room_id": 1, "performing_room_id": 2, "department_id": 1, "performing_department_id": 2},
        {"treatment_id": 2, "record_id": 5, "visit_id": 1, "treated_at": when, "request_text": None,
         "room_id": 1, "performing_room_id": 2, "department_id": 1, "performing_department_id": 2},
        {"treatment_id": 3, "record_id": 5, "visit_id": 1, "treated_at": when, "request_text": "",
         "room_id": 1, "performing_room_id": 2, "department_id": 1, "performing_department_id": 2},
        {"treatment_id": 4, "record_id": 5, "visit_id": 1, "treated_at": None, "request_text": None}])
    first = _one(treatments.first_treatment_per_record(t.treatments), record_id=5)
    assert first.treatment_id == 2
    assert first.room_id == 1  # NULL request text keeps the ordering room
    loc = treatments.treatment_effective_location(t.treatments)
    assert _one(loc, treatment_id=1).room_id == 2
    assert _one(loc, treatment_id=3).room_id == 1
    attrs = treatments.treatment_first_attributes(t.treatments).collect()
    assert {r.first_treatment_id for r in attrs} == {2}


def test_discharge_date_rules(spark):
    t = make_tables(spark, visits=[
        visit(1, approved_at=NOT_YET, discharged_at=NOT_YET, cost_updated_at=ts(2025, 3, 20)),
        visit(2, approved_at=NOT_YET, discharged_at=ts(2025, 3, 15)),
        visit(3, is_paid=0),
        visit(4, is_paid=None, approved_at=NOT_YET),
        visit(5, is_paid=None, approved_at=ts(2025, 3, 18, 23, 59))])
    d = {r.visit_id: r.ledger_discharge_date for r in visits.visit_discharge_date(t.visits).collect()}
    assert d == {1: dt.date(2025, 3, 20), 2: dt.date(2025, 3, 15), 3: None, 4: None, 5: dt.date(2025, 3, 18)}


def test_retail_bill_line(spark):
    t = make_tables(
        spark,
        medicine_bills=[{"bill_id": 1, "visit_id": 0, "treatment_id": None, "is_void": 0,
                         "billed_at": ts(2025, 3, 5), "cashiered_at": ts(2025, 3, 5, 11),
                         "finished_at": ts(2025, 3, 5, 12)},
                        {"bill_id": 2, "visit_id": 0, "is_void": 0, "billed_at": ts(2025, 3, 6),
                         "cashiered_at": NOT_YET, "finished_at": NOT_YET}],
        medicines=[{"line_id": 1, "bill_id": 1, "item_id": 9, "item_code": "T9", "item_name": "Thuốc 9",
                    "price": D("2.50"), "quantity": D("4.00")},
                   {"line_id": 2, "bill_id": 2, "item_id": 9, "price": D("1.00"), "quantity": D("1.00")}])
    row = _one(ledger.medicine_revenue_lines(t))
    assert row.visit_id is None
    assert row.care_type == L.OUTPATIENT
    assert row.reception_type == L.RETAIL_MEDICINE
    assert row.admission_date == dt.date(2025, 3, 5)
    assert row.revenue == pytest.approx(10.0)
    assert row.referrer_name == L.WALK_IN and row.referrer_group == L.WALK_IN


def test_bills_of_unknown_visits_take_the_specialty_of_their_service_lines(spark):
    bills = [{"bill_id": i, "visit_id": 70 + i, "is_void": 0, "billed_at": ts(2025, 3, 5), "cashiered_at": ts(2025, 3, 5, 11),
              "finished_at": ts(2025, 3, 5, 12)} for i in (1, 2)]
    lines = [{"line_id": i, "bill_id": i, "item_id": 9, "price": D("1.00"), "quantity": D("1.00")} for i in (1, 2)]
    t = make_tables(spark, visits=[visit(1)], services=[service(1, 71, performing_room_id=65), service(2, 1)],
                    medicine_bills=bills, medicines=lines)
    assert {r.line_id: r.specialty for r in ledger.medicine_revenue_lines(t).collect()} == {1: L.GASTRO, 2: L.GENERAL}
    assert [r.line_id for r in ledger.service_revenue_lines(t).collect()] == [2]


def test_receptions_and_owners_multiply_lines(spark):
    t = make_tables(
        spark,
        visits=[visit(1)],
        services=[service(1, 1)],
        receptions=[{"reception_id": 1, "visit_id": 1, "received_at": ts(2025, 3, 10, 7)},
                    {"reception_id": 2, "visit_id": 1, "received_at": ts(2025, 3, 10, 15)},
                    {"reception_id": 3, "visit_id": 1, "received_at": ts(2025, 3, 11, 7)}],
        referrer_owners=[
            {"referrer_code": "NGT1", "group_name": "Phòng khám đối tác", "salesperson": "Sale A",
             "valid_from": dt.date(2025, 1, 1), "valid_to": dt.date(2025, 3, 10)},
            {"referrer_code": "NGT1", "group_name": "Phòng khám đối tác", "salesperson": "Sale B",
             "valid_from": dt.date(2025, 3, 10), "valid_to": None},
            {"referrer_code": "NGT1 ", "group_name": "Phòng khám đối tác", "salesperson": "Sale C",
             "valid_from": dt.date(2025, 1, 1), "valid_to": None}])
    rows = ledger.revenue_ledger(t, *MARCH).collect()
    assert len(rows) == 4
    assert sorted(r.salesperson for r in rows) == ["Sale A", "Sale A", "Sale B", "Sale B"]
    assert {r.reception_type for r in rows} == {L.SAME_DAY_RECEPTION}


@pytest.mark.parametrize("admitted,expected", [
    (dt.date(2025, 3, 1), ["Sale A"]), (dt.date(2025, 3, 9), ["Sale A"]), (dt.date(2025, 3, 10), [None])])
def test_ownership_range_ends_included(spark, admitted, expected):
    t = make_tables(
        spark,
        visits=[visit(1, admitted_at=dt.datetime.combine(admitted, dt.time(22)))],
        services=[service(1, 1)],
        referrer_owners=[{"referrer_code": "NGT1", "group_name": "Phòng khám đối tác", "salesperson": "Sale A",
                          "valid_from": dt.date(2025, 3, 1), "valid_to": dt.date(2025, 3, 9)}])
    assert [r.salesperson for r in ledger.revenue_ledger(t, *MARCH).collect()] == expected


def test_test_patients_dropped_case_sensitively(spark):
    t = make_tables(
        spark,
        visits=[visit(1, patient_name="TEST A"), visit(2, patient_name="test a"),
                visit(3, patient_name=None), visit(4, patient_name="AN TESTING")],
        services=[service(1, 1), service(2, 2), service(3, 3), service(4, 4), service(5, None)])
    assert [r.visit_id for r in ledger.service_revenue_lines(t).collect()] == [2]
    assert [r.line_id for r in services.non_test_service_lines(t.services, t.visits).collect()] == [2]


def test_cancelled_records_and_zero_quantity_dropped(spark):
    t = make_tables(
        spark,
        visits=[visit(1)],
        services=[service(1, 1, record_id=11), service(2, 1, record_id=12), service(3, 1, record_id=13),
                  service(4, 1, record_id=14, quantity=D("0.00")), service(5, 1, record_id=15, quantity=None),
                  service(6, 1, record_id=16)],
        records=[{"record_id": 11, "visit_id": 1, "status": 0}, {"record_id": 12, "visit_id": 1,
                                                                 "discharge_type": 7},
                 {"record_id": 13, "visit_id": 1, "status": None, "discharge_type": None}])
    assert sorted(r.line_id for r in ledger.service_revenue_lines(t).collect()) == [3, 6]


def test_inpatient_surgery_specialties(spark):
    t = make_tables(
        spark,
        visits=[visit(1, visit_type=2)],
        services=[service(1, 1, item_code="DV_0322"), service(2, 1, quantity=D("0.00"), room_id=65)],
        medicine_bills=[{"bill_id": 1, "visit_id": 1, "is_void": 0, "billed_at": ts(2025, 3, 10),
                         "cashiered_at": ts(2025, 3, 10, 11), "finished_at": ts(2025, 3, 10, 12)}],
        medicines=[{"line_id": 1, "bill_id": 1, "item_id": 9, "price": D("1.00"), "quantity": D("1.00")}])
    s = _one(ledger.service_revenue_lines(t))
    m = _one(ledger.medicine_revenue_lines(t))
    assert s.specialty == L.SURGERY
    assert m.specialty == L.INPATIENT_SPECIALTY
    spec = _one(visits.visit_specialty_approval(t.visits, t.services, t.medicine_bills), visit_id=1)
    assert spec.service_specialty == L.INPATIENT_SPECIALTY


def test_followup_drops_no_group_and_blank_phone(spark):
    t = make_tables(
        spark,
        visits=[visit(1), visit(2, phone="  "), visit(3, referrer_id=None), visit(4, referrer_id=200),
                visit(5, main_icd10="Z00.0", main_diagnosis="KHÁM SỨC KHỎE TỔNG QUÁT"),
                visit(6, ward_id=None, district_id=None, province_id=None)],
        appointments=[{"appointment_id": i, "visit_id": i, "record_id": i * 100, "created_at": ts(2025, 3, 31, 10),
                       "due_at": ts(2025, 4, 10), "created_by": 7} for i in range(1, 7)])
    booked = followup.followup_booked(t, *MARCH).collect()
    assert sorted(r.visit_id for r in booked) == [1, 6]
    assert _one(followup.followup_booked(t, *MARCH), visit_id=6).address == "--"
    unbooked = followup.followup_unbooked(t, *MARCH).collect()
    assert unbooked == []  # every visit was booked within the period


def test_unbooked_cohort_ignores_bookings_outside_period(spark):
    t = make_tables(
        spark,
        visits=[visit(1), visit(2, ward_id=None, district_id=None, province_id=None)],
        appointments=[{"appointment_id": 1, "visit_id": 1, "record_id": 100, "created_at": ts(2025, 4, 1, 10),
                       "due_at": ts(2025, 4, 10), "created_by": 7}])
    rows = followup.followup_unbooked(t, *MARCH).collect()
    assert sorted(r.visit_id for r in rows) == [1, 2]
    assert _one(followup.followup_unbooked(t, *MARCH), visit_id=2).address == ""
    assert _one(followup.followup_unbooked(t, *MARCH), visit_id=1).appointment_date == dt.date(2025, 4, 10)


def test_prescription_text(spark):
    t = make_tables(
        spark,
        visits=[visit(1), visit(2)],
        services=[service(1, 1, item_id=9, drug_master_id=1, drug_quantity=D("2.00"), drug_usage="Uống",
                          drug_route="Miệng"),
                  service(2, 1, item_id=9, drug_master_id=1, drug_quantity=D("0.50"), drug_usage="Uống",
                          drug_route="Miệng"),
                  service(3, 1, item_id=9, drug_master_id=None, drug_quantity=D("1.00"), drug_usage="x",
                          drug_route="y"),
                  service(4, 1, item_id=9, drug_master_id=1, drug_quantity=D("0.00"), drug_usage="x",
                          drug_route="y")],
        medicines=[{"line_id": i, "bill_id": 1, "item_id": 9, "item_name": name}
                   for i, name in enumerate(["Thuốc A", "Thuốc A", "THUỐC A", None])])
    p = {r.visit_id: r.prescription for r in followup.visit_prescription_text(t).collect()}
    assert p[2] is None
    assert p[1] == ("THUỐC A: 0.5 viên Uống (Miệng); THUỐC A: 2 viên Uống (Miệng); "
                    "Thuốc A: 0.5 viên Uống (Miệng); Thuốc A: 2 viên Uống (Miệng)")


def test_pending_approval_once_and_medicine_approval_dates(spark):
    t = make_tables(
        spark,
        visits=[visit(1, approved_at=NOT_YET), visit(2, approved_at=dt.datetime(2001, 1, 1, 5)),
                visit(3, approved_at=ts(2025, 3, 31, 23, 30))],
        services=[service(1, 1), service(2, 2), service(3, 3)])
    s = approval.payment_approval_summary(t, *MARCH).collect()
    assert sorted(r.visit_id for r in s) == [1, 2, 3]
    assert _one(approval.payment_approval_summary(t, *MARCH), visit_id=3).approval_date == dt.date(2025, 3, 31)
    bills = make_tables(
        spark, visits=[visit(1, discharged_at=dt.datetime(2001, 1, 1))],
        medicine_bills=[{"bill_id": 1, "visit_id": 0, "is_void": 0, "billed_at": ts(2025, 3, 1),
                         "cashiered_at": ts(2025, 3, 1), "finished_at": dt.datetime(2001, 1, 1, 3)},
                        {"bill_id": 2, "visit_id": 1, "is_void": 0, "billed_at": ts(2025, 3, 1),
                         "cashiered_at": ts(2025, 3, 1), "finished_at": NOT_YET}])
    d = {r.bill_id: (r.discharge_date, r.approval_date)
         for r in medicines.medicine_bill_dates_approval(bills.medicine_bills, bills.visits).collect()}
    assert d[1] == (None, dt.date(2001, 1, 1))
    assert d[2] == (None, dt.date(2025, 3, 12))


def test_single_match_keeps_each_line_once(spark):
    t = make_tables(
        spark,
        visits=[visit(1)],
        services=[service(1, 1)],
        receptions=[{"reception_id": 1, "visit_id": 1, "received_at": ts(2025, 3, 10, 7)},
                    {"reception_id": 2, "visit_id": 1, "received_at": ts(2025, 3, 10, 15)}],
        referrer_owners=[
            {"referrer_code": "NGT1", "group_name": "Phòng khám đối tác", "salesperson": "Sale A",
             "valid_from": dt.date(2025, 1, 1), "valid_to": dt.date(2025, 3, 10)},
            {"referrer_code": "NGT1", "group_name": "Phòng khám đối tác", "salesperson": "Sale B",
             "valid_from": dt.date(2025, 3, 10), "valid_to": None}])
    assert len(ledger.revenue_ledger(t, *MARCH).collect()) == 4
    rows = ledger.revenue_ledger(t, *MARCH, single_match=True).collect()
    assert [(r.salesperson, r.reception_type) for r in rows] == [("Sale B", L.SAME_DAY_RECEPTION)]
    assert ledger.revenue_ledger(t, *MARCH, single_match=True).columns == list(ledger.LEDGER_COLUMNS)

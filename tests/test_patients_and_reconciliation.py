"""Lines outside the ledger, unattributed revenue, appointments, segments, return scores and text exports."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wardtally import queries
from wardtally.plans import jobs, ledger, patients, reconciliation
from wardtally.sinks import targets

from .conftest import data_root
from .compare import assert_same_rows
from .fixtures import NOT_YET, D, make_tables, service, ts, visit

# Revenue counts what is billed: service lines, and medicine lines of cashiered bills.
PATIENT_SEGMENTS_SQL = """
WITH v AS (SELECT visit_id, patient_id, CAST(admitted_at AS DATE) AS d FROM visits WHERE patient_name NOT LIKE '%TEST%'),
money AS (
  SELECT visit_id, CAST(total - other_source AS DECIMAL(30,4)) AS amount FROM services
  UNION ALL
  SELECT b.visit_id, CAST(m.price * m.quantity AS DECIMAL(30,4)) FROM medicines m JOIN medicine_bills b USING (bill_id)
  WHERE b.is_void = 0 AND b.cashiered_at <> TIMESTAMP '0001-01-01 00:00:00'),
per_visit AS (SELECT visit_id, sum(amount) AS amount FROM money GROUP BY visit_id),
p AS (SELECT patient_id, max(d) AS last_visit, count(*) AS visits, coalesce(sum(amount), 0) AS revenue
      FROM v LEFT JOIN per_visit USING (visit_id) GROUP BY patient_id),
s AS (SELECT *, CAST(1 + (5 * (rank() OVER (ORDER BY last_visit) - 1)) // count(*) OVER () AS INT) AS r,
             CAST(1 + (5 * (rank() OVER (ORDER BY visits) - 1)) // count(*) OVER () AS INT) AS f,
             CAST(1 + (5 * (rank() OVER (ORDER BY revenue) - 1)) // count(*) OVER () AS INT) AS m FROM p)
SELECT patient_id, last_visit, visits, CAST(revenue AS DOUBLE) AS revenue, r AS recency_score, f AS frequency_score,
       m AS revenue_score, concat(r, f, m) AS segment_code FROM s
"""

APPOINTMENT_OUTCOMES_SQL = """
WITH d AS (SELECT max(CAST(admitted_at AS DATE)) AS as_of FROM visits),
a AS (SELECT a.*, v.patient_id, CAST(a.due_at AS DATE) AS due_date
      FROM appointments a LEFT JOIN visits v USING (visit_id), d WHERE CAST(a.created_at AS DATE) <= as_of),
c AS (SELECT a.appointment_id, v.visit_id AS return_visit_id, CAST(v.admitted_at AS DATE) - a.due_date AS days_off,
             row_number() OVER (PARTITION BY a.appointment_id ORDER BY abs(CAST(v.admitted_at AS DATE) - a.due_date),
                                v.admitted_at, v.visit_id) AS n
      FROM a JOIN visits v ON v.patient_id = a.patient_id AND v.visit_id <> a.visit_id
                          AND v.admitted_at > a.created_at AND abs(CAST(v.admitted_at AS DATE) - a.due_date) <= 7),
r AS (SELECT visit_id AS return_visit_id, CAST(sum(total - other_source) AS DOUBLE) AS return_revenue
      FROM services GROUP BY visit_id)
SELECT appointment_id, patient_id, due_date,
       CASE WHEN due_date IS NULL THEN 'no date' WHEN return_visit_id IS NOT NULL THEN 'kept'
            WHEN due_date + 7 < as_of THEN 'missed' ELSE 'open' END AS outcome,
       return_visit_id, days_off, return_revenue
FROM a LEFT JOIN (SELECT * FROM c WHERE n = 1) USING (appointment_id) LEFT JOIN r USING (return_visit_id), d
"""


@pytest.mark.parametrize("query, sql", [(queries.patient_segments, PATIENT_SEGMENTS_SQL),
                                        (queries.appointment_outcomes, APPOINTMENT_OUTCOMES_SQL)])
def test_patient_reports_match_sql(spark, sf_dir, duck, query, sql):
    assert assert_same_rows(query(spark, sf_dir), duck.sql(sql)) > 0


def test_every_line_is_in_the_ledger_or_explained(tables):
    out = reconciliation.ledger_excluded_lines(tables)
    for source, table, rows in (("service", tables.services, ledger.service_revenue_lines(tables)),
                                ("medicine", tables.medicines, ledger.medicine_revenue_lines(tables)
                                 .filter(F.col("admission_date").isNotNull()))):
        here = out.filter(F.col("source") == source).select("line_id").distinct()
        there = rows.select("line_id").distinct()
        assert here.join(there, "line_id").count() == 0
        assert here.count() + there.count() == table.count()


def test_reasons_of_excluded_lines(spark):
    t = make_tables(spark, visits=[visit(1), visit(2, patient_name="TEST A"), visit(3, patient_name=None)],
                    services=[service(1, 1), service(2, 2, quantity=D("0.00")), service(3, 3), service(4, None),
                              service(5, 1, record_id=9)],
                    records=[{"record_id": 9, "visit_id": 1, "status": 0, "discharge_type": 7}],
                    medicine_bills=[{"bill_id": 1, "visit_id": 0, "is_void": 1, "billed_at": NOT_YET, "cashiered_at": NOT_YET},
                                    {"bill_id": 2, "visit_id": 8, "is_void": 0, "billed_at": ts(2025, 3, 1),
                                     "cashiered_at": ts(2025, 3, 1)}],
                    medicines=[{"line_id": i, "bill_id": i, "item_id": 1, "price": D("2.00"), "quantity": D("3.00")}
                               for i in (1, 2, 3)])
    found = {(r.source, r.line_id, r.reason) for r in reconciliation.ledger_excluded_lines(t).collect()}
    assert found == {("service", 2, "quantity"), ("service", 2, "test patient"), ("service", 3, "no name"),
                     ("service", 4, "no visit"), ("service", 5, "record cancelled"), ("service", 5, "discharge type"),
                     ("medicine", 1, "void bill"), ("medicine", 1, "not cashiered"), ("medicine", 1, "no date"),
                     ("medicine", 2, "no visit"), ("medicine", 3, "no bill")}


def test_causes_of_unattributed_revenue(spark):
    def owner(code, group, name, start, end=None):
        return {"referrer_code": code, "group_name": group, "salesperson": name, "valid_from": start, "valid_to": end}

    t = make_tables(spark, visits=[visit(1), visit(2, admitted_at=ts(2025, 5, 1))],
                    services=[service(1, 1), service(2, 2), service(3, 1, referrer_id=200), service(4, 1, referrer_id=None)],
                    referrer_owners=[owner("NGT1 ", "PHÒNG KHÁM ĐỐI TÁC", "An", dt.date(2025, 1, 1), dt.date(2025, 3, 31))])
    rows = reconciliation.unattributed_revenue(t, dt.date(2025, 1, 1), dt.date(2025, 12, 31)).collect()
    assert {(r.referrer_code, r.cause, r.lines, r.revenue, r.first_day) for r in rows} == {
        ("NGT1", "spelling", 1, 90.0, dt.date(2025, 3, 10)), ("NGT1", "date gap", 1, 90.0, dt.date(2025, 5, 1)),
        ("NGT2", "no owner", 1, 90.0, dt.date(2025, 3, 10)), (None, "no referrer", 1, 90.0, dt.date(2025, 3, 10))}
    unnamed = t.replace(referrer_owners=spark.createDataFrame(
        [("NGT2", None, "KHÁM SỨC KHỎE công ty", None, dt.date(2025, 1, 1), None)], t.referrer_owners.schema))
    assert ("NGT2", "no name") in {(r.referrer_code, r.cause) for r in reconciliation.unattributed_revenue(
        unnamed, dt.date(2025, 1, 1), dt.date(2025, 12, 31)).collect()}


def test_return_scores_learn_from_the_past_only(spark):
    sf_dir = os.path.join(data_root(), "sf0.1")
    tables = queries.load_tables(spark, sf_dir)
    as_of = queries.latest_admission_day(spark, sf_dir) - dt.timedelta(days=90)
    scores = patients.patient_return_scores(tables, as_of)
    past = tables.replace(visits=tables.visits.filter(F.to_date("admitted_at") <= F.lit(as_of)))
    later = (tables.visits.filter(F.to_date("admitted_at") > F.lit(as_of)).select("patient_id").distinct()
             .withColumn("back", F.lit(1)))
    count = past.visits.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"))
    rows = scores.join(count, "patient_id").join(later, "patient_id", "left").fillna(0, ["back"]).toPandas()
    assert len(rows) == count.count() and rows["return_probability"].between(0, 1).all()
    assert abs(rows["return_probability"].mean() - rows["back"].mean()) < 0.05

    def ordered(column):
        ranks, back = rows[column].rank(), rows["back"] == 1
        return (ranks[back].mean() - (back.sum() + 1) / 2) / (~back).sum()

    assert ordered("return_probability") >= ordered("n") - 0.02
    alone = patients.patient_return_scores(past, as_of).toPandas().set_index("patient_id")["return_probability"]
    assert (rows.set_index("patient_id")["return_probability"] - alone).abs().max() < 0.01


def test_sql_report_is_loaded_with_text_dates(spark):
    def receipt(i, at, **kw):
        return {"invoice_id": i, "visit_id": 1, "invoice_type": 1, "is_void": 0, "amount": D("5.00"), "invoiced_at": at} | kw

    t = make_tables(spark, invoices=[receipt(1, ts(2025, 2, 28)), receipt(2, ts(2025, 3, 2)), receipt(3, ts(2025, 1, 31)),
                                     receipt(4, ts(2025, 3, 2), is_void=1), receipt(5, ts(2025, 3, 20))])
    target = tempfile.mkdtemp(prefix="sql-report-")
    today = dt.date(2025, 3, 15)
    jobs.load_sql_report(t, queries.VALID_RECEIPTS_SQL, today, target, jobs.ReportSettings("previous_month", "replace"))
    jobs.load_sql_report(t, queries.VALID_RECEIPTS_SQL, today, target, jobs.ReportSettings("month_to_date", "append"))
    expected = {(1, "2025-02-28"), (2, "2025-03-02")}
    assert {(r.invoice_id, r.invoiced_at) for r in targets.read_target(spark, target).collect()} == expected
    with pytest.raises(Exception, match="no_such_table"):
        jobs.load_sql_report(t, "SELECT * FROM no_such_table", today, target)
    assert targets.target_row_count(spark, target) == 2
    odd = "SELECT NULL AS note, sum(i.amount), max(i.invoiced_at) AS `last.day` FROM invoices i;"
    jobs.load_sql_report(t, odd, today, target)
    assert targets.read_target(spark, target).first()["last.day"] == "2025-03-20"


def test_text_exports_count_every_row(spark):
    t = make_tables(spark, visits=[visit(1), visit(2, admitted_at=ts(2025, 3, 20))], services=[service(1, 1), service(2, 2)])
    root = tempfile.mkdtemp(prefix="exports-")
    rows = jobs.export_text_reports(t, dt.date(2025, 3, 1), dt.date(2025, 3, 31), root).collect()
    admitted = {r.date_text: r.rows for r in rows if (r.report, r.column_name) == ("revenue_ledger", "admission_date")}
    assert admitted == {"2025-03-10": 1, "2025-03-20": 1}
    assert sorted(os.listdir(root)) == ["followup_list", "payment_approval", "revenue_ledger"]

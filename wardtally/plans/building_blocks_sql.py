"""Building blocks, audits and management views stated as plain SQL (DuckDB dialect).

Each constant states what one Spark plan of this package computes, written
independently of it, so tests can compare the two on the same tables.
Period slots (``${start}``, ``${end}``, ...) are filled by
``ledger_sql.render``.
"""

from .approval_sql import APPROVAL_CTES_SQL, APPROVAL_REVENUE_LINES_BODY_SQL
from .followup_sql import FOLLOWUP_BOOKED_BODY_SQL, FOLLOWUP_CTES_SQL, FOLLOWUP_UNBOOKED_BODY_SQL
from .ledger_sql import COMMON_CTES_SQL, LEDGER_CTES_SQL

VISIT_CODE_LABELS_SQL = """
SELECT visit_id,
    CASE WHEN visit_type = 1 THEN 'Ngoại trú' ELSE 'Nội trú' END AS care_type,
    CASE WHEN payer_type = 1 THEN 'BH' ELSE 'DV' END AS visit_payer,
    CASE WHEN sex = 2 THEN 'Nữ' ELSE 'Nam' END AS sex_ledger,
    CASE WHEN sex = 1 THEN 'Nam' WHEN sex = 2 THEN 'Nữ' ELSE '' END AS sex_followup,
    CASE WHEN is_paid = 1 THEN 'Đã nộp' ELSE 'Chưa nộp' END AS paid_state,
    CASE WHEN is_approved = 1 THEN 'Đã nộp' ELSE 'Chưa nộp' END AS approved_state
FROM visits
"""

VISIT_SENTINEL_DATES_SQL = """
SELECT visit_id,
    CASE WHEN CAST(approved_at AS DATE) IN (DATE '0001-01-01', DATE '2001-01-01') THEN NULL
         ELSE CAST(approved_at AS DATE) END AS approval_date,
    CASE WHEN CAST(discharged_at AS DATE) IN (DATE '0001-01-01', DATE '2001-01-01') THEN NULL
         ELSE CAST(discharged_at AS DATE) END AS approval_discharge_date,
    nullif(CAST(discharged_at AS DATE), DATE '0001-01-01') AS discharge_date_plain
FROM visits
"""

VISIT_DISCHARGE_DATE_SQL = """
SELECT visit_id,
    nullif(CASE
        WHEN is_paid = 1 THEN CASE
            WHEN CAST(approved_at AS DATE) = DATE '0001-01-01'
                 AND CAST(discharged_at AS DATE) = DATE '0001-01-01' THEN CAST(cost_updated_at AS DATE)
            WHEN CAST(approved_at AS DATE) = DATE '0001-01-01' THEN CAST(discharged_at AS DATE)
            ELSE CAST(approved_at AS DATE) END
        WHEN is_paid IS NULL THEN CAST(approved_at AS DATE)
        ELSE NULL END, DATE '0001-01-01') AS ledger_discharge_date
FROM visits
"""

VISIT_ADDRESS_TEXT_SQL = """
WITH cat AS (SELECT DISTINCT kind, id, name FROM catalog)
SELECT v.visit_id,
    concat_ws(', ', v.ward_name, v.district_name, v.province_name) AS address_ledger,
    coalesce(w.name, '') || '-' || coalesce(d.name, '') || '-' || coalesce(p.name, '') AS address_booked,
    concat_ws(', ', w.name, d.name, p.name) AS address_unbooked
FROM visits v
LEFT JOIN cat w ON w.kind = 'ward' AND w.id = v.ward_id
LEFT JOIN cat d ON d.kind = 'district' AND d.id = v.district_id
LEFT JOIN cat p ON p.kind = 'province' AND p.id = v.province_id
"""

REFERRER_GROUP_NAMES_SQL = """
WITH cat AS (SELECT DISTINCT kind, id, code, name, parent_id FROM catalog)
SELECT r.id AS referrer_id, r.code AS referrer_code, r.name AS referrer_name, r.parent_id AS group_id,
       g.name AS group_name
FROM cat r LEFT JOIN cat g ON g.kind = 'referrer_group' AND g.id = r.parent_id
WHERE r.kind = 'referrer'
"""

SERVICE_LINE_GROUP_CODES_SQL = """
WITH cat AS (SELECT DISTINCT kind, id, code, name FROM catalog)
SELECT s.line_id,
    CASE WHEN s.group_id IN (7, 8) THEN 'THUOC' ELSE 'DVKT' END AS category,
    coalesce(sg.code, g.code) AS subgroup_code,
    coalesce(sg.name, g.name) AS subgroup_name,
    g.code AS group_code
FROM services s
LEFT JOIN cat g ON g.kind = 'service_group' AND g.id = s.group_id
LEFT JOIN cat sg ON sg.kind = 'service_subgroup' AND sg.id = s.subgroup_id
"""

SERVICE_LINE_STAFF_PLACES_SQL = f"""
WITH {COMMON_CTES_SQL}
SELECT s.line_id,
    od.name AS ordering_department, orm.name AS ordering_room,
    pd.name AS performing_department, prm.name AS performing_room,
    ft.assistant_id AS ordering_doctor_id, odoc.name AS ordering_doctor,
    s.performer_id, pdoc.name AS performer
FROM services s
LEFT JOIN first_treatment ft ON ft.record_id = s.record_id
LEFT JOIN cat od ON od.kind = 'department' AND od.id = ft.department_id
LEFT JOIN cat orm ON orm.kind = 'room' AND orm.id = ft.room_id
LEFT JOIN cat pd ON pd.kind = 'department' AND pd.id = s.performing_department_id
LEFT JOIN cat prm ON prm.kind = 'room' AND prm.id = s.performing_room_id
LEFT JOIN cat odoc ON odoc.kind = 'staff' AND odoc.id = ft.assistant_id
LEFT JOIN cat pdoc ON pdoc.kind = 'staff' AND pdoc.id = s.performer_id
"""

FIRST_TREATMENT_PER_RECORD_SQL = f"""
WITH {COMMON_CTES_SQL}
SELECT record_id, first_treatment_id AS treatment_id, room_id, department_id, performing_room_id,
       performing_department_id, performer_id, assistant_id
FROM first_treatment
"""

TREATMENT_EFFECTIVE_LOCATION_SQL = """
SELECT treatment_id,
    CASE WHEN length(request_text) > 0 THEN performing_room_id ELSE room_id END AS room_id,
    CASE WHEN length(request_text) > 0 THEN performing_department_id ELSE department_id END AS department_id
FROM treatments
"""

TREATMENT_FIRST_ATTRIBUTES_SQL = f"""
WITH {COMMON_CTES_SQL}
SELECT t.treatment_id, t.record_id, f.first_treatment_id, f.room_id, f.department_id, f.performing_room_id,
       f.performing_department_id, f.performer_id, f.assistant_id
FROM treatments t JOIN first_treatment f ON f.record_id = t.record_id
"""

VALID_SERVICE_INVOICES_SQL = """
SELECT invoice_id, visit_id, amount, discount FROM invoices WHERE invoice_type = 1 AND is_void = 0
"""

INVOICE_DISCOUNT_PRORATION_SQL = """
WITH inv AS (SELECT invoice_id, amount, discount FROM invoices WHERE invoice_type = 1 AND is_void = 0),
shares AS (
    SELECT s.*, coalesce(CASE WHEN CAST(i.amount AS DOUBLE) <> 0
        THEN CAST(s.patient_amount AS DOUBLE) * CAST(i.discount AS DOUBLE) / CAST(i.amount AS DOUBLE) END,
        0.0) AS share
    FROM services s LEFT JOIN inv i ON i.invoice_id = s.invoice_id)
SELECT line_id, invoice_id, share,
    CAST(total - other_source AS DOUBLE) - share AS revenue,
    CAST(self_pay AS DOUBLE) - share AS patient_pay
FROM shares
"""

CASHIERED_MEDICINE_BILLS_SQL = """
SELECT bill_id, visit_id, treatment_id, billed_at, cashiered_at, finished_at
FROM medicine_bills WHERE is_void = 0 AND cashiered_at <> TIMESTAMP '0001-01-01 00:00:00'
"""

CASHIERED_MEDICINE_LINES_SQL = """
SELECT line_id, bill_id, item_id, item_code, item_name, CAST(price * quantity AS DOUBLE) AS amount
FROM medicines m
WHERE bill_id IN (SELECT bill_id FROM medicine_bills
                  WHERE is_void = 0 AND cashiered_at <> TIMESTAMP '0001-01-01 00:00:00')
"""

LINE_AMOUNTS_UNPRORATED_SQL = f"""
SELECT 'service' AS source, line_id, CAST(total - other_source AS DOUBLE) AS revenue,
       CAST(other_source AS DOUBLE) AS discount, CAST(insurer_pay AS DOUBLE) AS insurer_pay
FROM services
UNION ALL
SELECT 'medicine', line_id, amount, 0.0, 0.0 FROM ({CASHIERED_MEDICINE_LINES_SQL})
"""

SERVICE_RECEPTION_TYPE_SQL = """
SELECT s.line_id, r.reception_id, CASE WHEN r.reception_id IS NULL THEN 'DTB' ELSE 'KCB' END AS reception_type
FROM services s
LEFT JOIN receptions r ON r.visit_id = s.visit_id AND CAST(r.received_at AS DATE) = CAST(s.performed_at AS DATE)
"""

MEDICINE_BILL_DATES_LEDGER_SQL = f"""
SELECT b.bill_id,
    nullif(CASE WHEN b.visit_id <> 0 THEN CAST(v.admitted_at AS DATE) ELSE CAST(b.billed_at AS DATE) END,
           DATE '0001-01-01') AS admission_date,
    nullif(CAST(b.billed_at AS DATE), DATE '0001-01-01') AS service_date,
    nullif(CASE WHEN CAST(b.cashiered_at AS DATE) = DATE '0001-01-01' THEN CAST(b.finished_at AS DATE)
                ELSE CAST(b.cashiered_at AS DATE) END, DATE '0001-01-01') AS discharge_date
FROM ({CASHIERED_MEDICINE_BILLS_SQL}) b
LEFT JOIN visits v ON b.visit_id <> 0 AND v.visit_id = b.visit_id
"""

MEDICINE_BILL_DATES_APPROVAL_SQL = f"""
SELECT b.bill_id,
    CASE
        WHEN CAST(b.finished_at AS DATE) = DATE '0001-01-01' THEN NULL
        WHEN b.visit_id = 0 AND CAST(b.finished_at AS DATE) = DATE '2001-01-01' THEN NULL
        WHEN b.visit_id = 0 THEN CAST(b.finished_at AS DATE)
        WHEN CAST(v.discharged_at AS DATE) IN (DATE '0001-01-01', DATE '2001-01-01') THEN NULL
        ELSE CAST(v.discharged_at AS DATE) END AS discharge_date,
    CASE
        WHEN b.visit_id = 0 THEN nullif(CAST(b.finished_at AS DATE), DATE '0001-01-01')
        WHEN CAST(v.approved_at AS DATE) IN (DATE '0001-01-01', DATE '2001-01-01') THEN NULL
        ELSE CAST(v.approved_at AS DATE) END AS approval_date
FROM ({CASHIERED_MEDICINE_BILLS_SQL}) b
LEFT JOIN visits v ON b.visit_id <> 0 AND v.visit_id = b.visit_id
"""

VISIT_SPECIALTY_LEDGER_SQL = f"""
WITH {COMMON_CTES_SQL}
SELECT visit_id,
    CASE WHEN s_flag THEN 'Phẫu thuật' WHEN o_flag THEN 'Ngoại phẫu' WHEN i_flag THEN 'Nội trú'
         WHEN g_flag THEN 'Tiêu hóa' ELSE 'Đa Khoa' END AS service_specialty,
    CASE WHEN i_flag THEN 'Nội trú' WHEN s_flag THEN 'Phẫu thuật' WHEN o_flag THEN 'Ngoại phẫu'
         WHEN g_flag THEN 'Tiêu hóa' ELSE 'Đa Khoa' END AS medicine_specialty
FROM visit_spec
WHERE visit_id IN (SELECT visit_id FROM visits)
"""

VISIT_SPECIALTY_APPROVAL_SQL = f"""
WITH {APPROVAL_CTES_SQL},
base AS (SELECT visit_id, visit_type FROM visits UNION ALL SELECT 0, NULL)
SELECT b.visit_id,
    CASE WHEN b.visit_type = 2 THEN 'Nội trú' WHEN coalesce(sg.g, false) THEN 'Tiêu hóa' ELSE 'Đa Khoa' END
        AS service_specialty,
    CASE WHEN b.visit_type = 2 THEN 'Nội trú' WHEN coalesce(bg.g, false) THEN 'Tiêu hóa' ELSE 'Đa Khoa' END
        AS medicine_specialty
FROM base b
LEFT JOIN svc_gastro sg ON sg.visit_id = b.visit_id
LEFT JOIN bill_gastro bg ON bg.visit_id = b.visit_id
"""

SALES_ATTRIBUTION_SQL = f"""
WITH {COMMON_CTES_SQL}
SELECT v.visit_id, ref.referrer_code, o.salesperson
FROM visits v
LEFT JOIN ref ON ref.referrer_id = v.referrer_id
LEFT JOIN referrer_owners o
    ON o.referrer_code = ref.referrer_code AND o.group_name = ref.group_name
    AND CAST(v.admitted_at AS DATE) BETWEEN o.valid_from AND coalesce(o.valid_to, DATE '9999-12-31')
"""

VISIT_REVENUE_TOTALS_SQL = """
SELECT visit_id, count(*) AS lines,
    CAST(sum(total - other_source) AS DOUBLE) AS revenue,
    CAST(sum(insurer_pay) AS DOUBLE) AS insurer_pay,
    CAST(sum(total - other_source) - sum(insurer_pay) AS DOUBLE) AS non_insured_revenue
FROM services GROUP BY visit_id
"""

APPROVALS_IN_PERIOD_OR_PENDING_SQL = f"""
SELECT visit_id, approval_date, approval_date IS NULL AS pending
FROM ({VISIT_SENTINEL_DATES_SQL})
WHERE approval_date BETWEEN ${{start}} AND ${{end}} OR approval_date IS NULL
"""

VISIT_DIAGNOSIS_TEXT_SQL = """
SELECT visit_id, main_icd10 || '-' || main_diagnosis AS main_diagnosis,
       other_icd10 || '-' || other_diagnosis AS other_diagnosis
FROM visits
"""

CONTACTABLE_VISITS_SQL = "SELECT visit_id, phone FROM visits WHERE trim(phone) <> ''"

NON_HEALTH_CHECK_VISITS_SQL = f"""
WITH {COMMON_CTES_SQL}
SELECT v.visit_id, ref.group_name AS referrer_group, v.main_icd10 || '-' || v.main_diagnosis AS main_diagnosis
FROM visits v LEFT JOIN ref ON ref.referrer_id = v.referrer_id
WHERE NOT contains(lower(ref.group_name), lower('khám sức khỏe'))
  AND lower(v.main_icd10 || '-' || v.main_diagnosis) <> lower('Z00.0-Khám sức khỏe tổng quát')
"""

VISITS_WITHOUT_BOOKING_SQL = """
SELECT visit_id FROM visits v
WHERE NOT EXISTS (SELECT 1 FROM appointments a WHERE a.visit_id = v.visit_id
                  AND CAST(a.created_at AS DATE) BETWEEN ${start} AND ${end})
"""

RECORD_FIRST_APPOINTMENT_SQL = """
SELECT a.record_id, a.appointment_id, a.created_by, CAST(a.due_at AS DATE) AS due_date
FROM appointments a
WHERE a.appointment_id = (SELECT min(b.appointment_id) FROM appointments b WHERE b.record_id = a.record_id)
"""

APPOINTMENT_BOOKER_NAME_SQL = """
SELECT a.appointment_id, a.created_by AS booked_by_id, s.name AS booked_by
FROM appointments a
LEFT JOIN (SELECT DISTINCT id, name FROM catalog WHERE kind = 'staff') s ON s.id = a.created_by
"""

APPOINTMENT_RECORD_DOCTOR_SQL = """
SELECT a.appointment_id, r.assistant_id, s.name AS doctor
FROM appointments a
LEFT JOIN records r ON r.record_id = a.record_id
LEFT JOIN (SELECT DISTINCT id, name FROM catalog WHERE kind = 'staff') s ON s.id = r.assistant_id
"""

VISIT_MAX_ASSISTANT_SQL = """
SELECT x.visit_id, x.assistant_id, s.name AS assistant
FROM (SELECT visit_id, max(assistant_id) AS assistant_id FROM treatments GROUP BY visit_id) x
LEFT JOIN (SELECT DISTINCT id, name FROM catalog WHERE kind = 'staff') s ON s.id = x.assistant_id
"""

VISIT_PRESCRIPTION_TEXT_SQL = f"""
WITH {FOLLOWUP_CTES_SQL}
SELECT v.visit_id, rx.prescription FROM visits v LEFT JOIN rx ON rx.visit_id = v.visit_id
"""

RECORD_EXAM_REASON_SQL = """
SELECT e.record_id, e.reason FROM exams e
WHERE e.exam_id = (SELECT min(x.exam_id) FROM exams x WHERE x.record_id = e.record_id)
"""

PATIENT_RESULT_LINK_SQL = """
SELECT visit_id, 'https://results.example.invalid/treatment?uid=' || sha256(CAST(patient_id AS VARCHAR))
       AS result_link
FROM visits
"""

ACTIVE_RECORDS_SQL = """
SELECT record_id, visit_id, status, discharge_type FROM records
WHERE status IS DISTINCT FROM 0 AND discharge_type IS DISTINCT FROM 7
"""

NON_TEST_SERVICE_LINES_SQL = """
SELECT s.line_id, s.visit_id FROM services s JOIN visits v ON v.visit_id = s.visit_id
WHERE v.patient_name NOT LIKE '%TEST%'
"""

VISITS_IN_PERIOD_SQL = """
SELECT visit_id, CAST(admitted_at AS DATE) AS admission_date FROM visits
WHERE CAST(admitted_at AS DATE) BETWEEN ${start} AND ${end}
"""

VISIT_DATE_BATCHES_SQL = """
WITH span AS (SELECT min(CAST(admitted_at AS DATE)) AS s, max(CAST(admitted_at AS DATE)) AS e FROM visits),
labelled AS (
    SELECT v.visit_id, CAST(v.admitted_at AS DATE) AS admission_date,
           span.s + CAST(floor((CAST(v.admitted_at AS DATE) - span.s) / ${days}) * ${days} AS INTEGER)
               AS batch_start, span.e AS period_end
    FROM visits v, span)
SELECT visit_id, admission_date, batch_start,
       least(batch_start + (${days} - 1), period_end) AS batch_end
FROM labelled
"""

DATES_TO_TEXT_SQL = """
SELECT * REPLACE (
    strftime(CAST(admitted_at AS DATE), '%Y-%m-%d') AS admitted_at,
    strftime(CAST(discharged_at AS DATE), '%Y-%m-%d') AS discharged_at,
    strftime(CAST(approved_at AS DATE), '%Y-%m-%d') AS approved_at,
    strftime(CAST(cost_updated_at AS DATE), '%Y-%m-%d') AS cost_updated_at)
FROM visits
"""

INVOICE_DISCOUNT_RECONCILIATION_SQL = f"""
WITH p AS ({INVOICE_DISCOUNT_PRORATION_SQL.replace("SELECT line_id, invoice_id, share,", "SELECT line_id, invoice_id, share, patient_amount,")}),
per AS (SELECT invoice_id, count(*) AS lines, sum(patient_amount) AS pa, sum(share) AS shared
        FROM p WHERE invoice_id IS NOT NULL GROUP BY invoice_id)
SELECT i.invoice_id, CAST(i.amount AS DOUBLE) AS amount, CAST(i.discount AS DOUBLE) AS discount,
       coalesce(per.lines, 0) AS lines, CAST(per.pa AS DOUBLE) AS line_patient_amount,
       coalesce(per.shared, 0.0) AS shared,
       CAST(i.discount AS DOUBLE) - coalesce(per.shared, 0.0) AS gap,
       abs(CAST(i.discount AS DOUBLE) - coalesce(per.shared, 0.0)) <= 0.01 AS balanced
FROM invoices i LEFT JOIN per ON per.invoice_id = i.invoice_id
WHERE i.invoice_type = 1 AND i.is_void = 0 AND i.discount IS NOT NULL AND i.discount <> 0
"""

# Brute force on purpose: every pair of distinct rows of a key is compared.
OWNER_INTERVAL_OVERLAP_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM referrer_owners),
cnt AS (SELECT referrer_code, group_name, count(*) AS rows FROM referrer_owners GROUP BY ALL),
dcnt AS (SELECT referrer_code, group_name, count(*) AS distinct_rows FROM d GROUP BY ALL),
ov AS (
    SELECT a.referrer_code, a.group_name, count(*) AS overlapping
    FROM d a
    WHERE EXISTS (
        SELECT 1 FROM d b
        WHERE b.referrer_code IS NOT DISTINCT FROM a.referrer_code
          AND b.group_name IS NOT DISTINCT FROM a.group_name
          AND (b.referrer_name, b.salesperson, b.valid_from, b.valid_to)
              IS DISTINCT FROM (a.referrer_name, a.salesperson, a.valid_from, a.valid_to)
          AND b.valid_from <= coalesce(a.valid_to, DATE '9999-12-31')
          AND a.valid_from <= coalesce(b.valid_to, DATE '9999-12-31'))
    GROUP BY ALL)
SELECT c.referrer_code, c.group_name, c.rows, dc.distinct_rows, coalesce(ov.overlapping, 0) AS overlapping
FROM cnt c
JOIN dcnt dc ON dc.referrer_code IS NOT DISTINCT FROM c.referrer_code
    AND dc.group_name IS NOT DISTINCT FROM c.group_name
LEFT JOIN ov ON ov.referrer_code IS NOT DISTINCT FROM c.referrer_code
    AND ov.group_name IS NOT DISTINCT FROM c.group_name
WHERE c.rows <> dc.distinct_rows OR coalesce(ov.overlapping, 0) > 0
"""

SAME_DAY_RECEPTION_DUPLICATES_SQL = """
SELECT visit_id, CAST(received_at AS DATE) AS reception_day, count(*) AS rows,
       count(DISTINCT reception_id) AS distinct_receptions,
       count(*) - count(DISTINCT (reception_id, received_at)) AS exact_repeats
FROM receptions GROUP BY ALL HAVING count(*) >= 2
"""

DAILY_REVENUE_BY_CATEGORY_SQL = f"""
WITH {LEDGER_CTES_SQL}
SELECT service_date, care_type, category, reception_type, count(*) AS lines,
       sum(revenue) AS revenue, sum(insurer_pay) AS insurer_pay, sum(patient_pay) AS patient_pay
FROM ledger GROUP BY ALL
"""

MONTHLY_REVENUE_BY_SALESPERSON_SQL = f"""
WITH {LEDGER_CTES_SQL}
SELECT date_trunc('month', admission_date)::DATE AS month, salesperson, count(*) AS lines,
       count(DISTINCT visit_id) AS visits, sum(revenue) AS revenue
FROM ledger GROUP BY ALL
"""

COMMISSION_STATEMENT_SQL = f"""
WITH {LEDGER_CTES_SQL},
m AS MATERIALIZED (SELECT date_trunc('month', admission_date)::DATE AS month, salesperson, referrer_group, visit_id,
                          coalesce(revenue, 0) AS revenue,
                          CASE WHEN paid_state = 'Đã nộp' THEN coalesce(revenue, 0) ELSE 0 END AS paid
                   FROM ledger)
SELECT 'group' AS level, month, salesperson, referrer_group, count(*) AS lines, count(DISTINCT visit_id) AS visits,
       sum(revenue) AS revenue, sum(paid) AS paid_revenue FROM m GROUP BY month, salesperson, referrer_group
UNION ALL
SELECT 'salesperson', month, salesperson, NULL, count(*), count(DISTINCT visit_id), sum(revenue), sum(paid)
FROM m GROUP BY month, salesperson
UNION ALL
SELECT 'month', month, NULL, NULL, count(*), count(DISTINCT visit_id), sum(revenue), sum(paid) FROM m GROUP BY month
UNION ALL
SELECT 'total', NULL, NULL, NULL, count(*), count(DISTINCT visit_id), sum(revenue), sum(paid) FROM m HAVING count(*) > 0
"""

MONTHLY_REVENUE_BY_SPECIALTY_SQL = f"""
WITH {LEDGER_CTES_SQL}
SELECT date_trunc('month', admission_date)::DATE AS month, specialty, category, count(*) AS lines,
       count(DISTINCT visit_id) AS visits, sum(revenue) AS revenue
FROM ledger GROUP BY ALL
"""

REVENUE_BY_REFERRER_GROUP_MONTH_SQL = f"""
WITH {LEDGER_CTES_SQL}
SELECT date_trunc('month', admission_date)::DATE AS month, referrer_group, count(*) AS lines,
       count(DISTINCT patient_code) AS patients, sum(revenue) AS revenue
FROM ledger GROUP BY ALL
"""

TOP_SERVICES_BY_REVENUE_MONTH_SQL = f"""
WITH {LEDGER_CTES_SQL},
per AS (SELECT date_trunc('month', admission_date)::DATE AS month, item_code, sum(revenue) AS revenue,
               count(*) AS lines
        FROM ledger WHERE category = 'DVKT' AND item_code IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST,
                                        item_code COLLATE "binary") AS rank FROM per)
SELECT month, CAST(rank AS INTEGER) AS rank, item_code, revenue, lines FROM ranked WHERE rank <= ${{k}}
"""

PENDING_APPROVAL_BACKLOG_SQL = f"""
WITH {COMMON_CTES_SQL}, {APPROVAL_CTES_SQL},
lines AS MATERIALIZED ({APPROVAL_REVENUE_LINES_BODY_SQL})
SELECT date_trunc('month', admission_date)::DATE AS month, care_type, category,
       count(DISTINCT visit_id) AS visits, count(*) AS lines, CAST(sum(revenue) AS DOUBLE) AS revenue,
       min(admission_date) AS oldest_admission,
       CAST(${{as_of}} - min(admission_date) AS INTEGER) AS max_age_days
FROM lines WHERE approval_date IS NULL AND admission_date <= ${{as_of}}
GROUP BY ALL
"""

RETAIL_MEDICINE_DAILY_SALES_SQL = f"""
WITH b AS (SELECT bill_id, CAST(billed_at AS DATE) AS sale_date FROM ({CASHIERED_MEDICINE_BILLS_SQL})
           WHERE visit_id = 0),
l AS (SELECT b.sale_date, m.item_id, CAST(m.price * m.quantity AS DOUBLE) AS amount
      FROM medicines m JOIN b ON b.bill_id = m.bill_id)
SELECT b.sale_date, count(*) AS bills,
       coalesce((SELECT count(*) FROM l WHERE l.sale_date = b.sale_date), 0) AS lines,
       (SELECT sum(amount) FROM l WHERE l.sale_date = b.sale_date) AS revenue,
       coalesce((SELECT count(DISTINCT item_id) FROM l WHERE l.sale_date = b.sale_date), 0) AS items
FROM b GROUP BY b.sale_date
"""

FOLLOWUP_COHORT_COUNTS_SQL = f"""
WITH {FOLLOWUP_CTES_SQL},
booked AS MATERIALIZED ({FOLLOWUP_BOOKED_BODY_SQL}),
unbooked AS MATERIALIZED ({FOLLOWUP_UNBOOKED_BODY_SQL})
SELECT 'booked' AS cohort, visit_date, count(*) AS rows, count(DISTINCT visit_id) AS visits
FROM booked GROUP BY ALL
UNION ALL
SELECT 'unbooked', visit_date, count(*), count(DISTINCT visit_id) FROM unbooked GROUP BY ALL
"""

REPORT_SQL_FOR_PERIOD_SQL = """
SELECT CAST(performed_at AS DATE) AS service_date, count(*) AS lines,
       CAST(sum(total - other_source) AS DOUBLE) AS revenue
FROM services
WHERE CAST(performed_at AS DATE) BETWEEN ${start} AND ${end} AND quantity <> 0
GROUP BY ALL
"""

SOURCE_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE {' OR '.join(f'{k} IS NULL' for k in keys)}) AS null_keys,
       count(*) - count(*) FILTER (WHERE {' OR '.join(f'{k} IS NULL' for k in keys)})
           - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(keys)} FROM {name}
                                    WHERE {' AND '.join(f'{k} IS NOT NULL' for k in keys)})) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows
FROM {name}"""
    for name, keys in [
        ("visits", ["visit_id"]), ("services", ["line_id"]), ("treatments", ["treatment_id"]),
        ("records", ["record_id"]), ("invoices", ["invoice_id"]), ("receptions", ["reception_id"]),
        ("medicine_bills", ["bill_id"]), ("medicines", ["line_id"]), ("appointments", ["appointment_id"]),
        ("exams", ["exam_id"]), ("referrer_owners", ["referrer_code", "group_name", "valid_from"]),
        ("catalog", ["kind", "id"])])

DAILY_REVENUE_STREAM_SQL = """
SELECT CAST(performed_at AS DATE) AS service_date, count(*) AS lines,
       CAST(sum(total - other_source) AS DOUBLE) AS revenue
FROM services WHERE quantity <> 0 GROUP BY ALL
"""

BOOKING_COUNTS_STREAM_SQL = """
SELECT CAST(created_at AS DATE) AS created_date, room_id, count(*) AS appointments,
       count(DISTINCT visit_id) AS visits
FROM appointments GROUP BY ALL
"""

# Brute force on purpose: a day d in a gap of a key lies after some range and
# before some later range, and inside none; consecutive uncovered days are
# grouped into one gap.
REFERRER_OWNER_GAPS_SQL = """
WITH r AS (SELECT DISTINCT referrer_code, group_name, valid_from,
                  coalesce(valid_to, DATE '9999-12-31') AS valid_to
           FROM referrer_owners WHERE referrer_code IS NOT NULL),
span AS (SELECT referrer_code, group_name, min(valid_from) AS f, max(valid_from) AS l FROM r GROUP BY ALL),
days AS (SELECT s.referrer_code, s.group_name, CAST(d AS DATE) AS d
         FROM span s, generate_series(s.f, s.l, INTERVAL 1 DAY) g(d)),
uncovered AS (
    SELECT d.* FROM days d
    WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.referrer_code = d.referrer_code
                      AND r.group_name IS NOT DISTINCT FROM d.group_name AND d.d BETWEEN r.valid_from AND r.valid_to)),
grouped AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY referrer_code, group_name ORDER BY d) AS INTEGER) AS g
            FROM uncovered)
SELECT referrer_code, group_name, min(d) AS gap_from, max(d) AS gap_to, CAST(count(*) AS INTEGER) AS gap_days
FROM grouped GROUP BY referrer_code, group_name, g
"""

"""Payment approval stated as plain SQL (DuckDB dialect), to check the Spark plans.

``${start}``, ``${end}`` and ``${open_end}`` are filled by ``ledger_sql.render``.
"""

from .ledger_sql import COMMON_CTES_SQL

# Approval specialty inputs: gastro rooms among a visit's service lines and
# among its medicine bills (voided too; all retail bills share visit 0).
APPROVAL_CTES_SQL = """
svc_gastro AS (
    SELECT visit_id, bool_or(coalesce(performing_room_id IN (65, 110, 270, 271, 272)
                                      OR room_id IN (65, 110, 270, 271, 272), false)) AS g
    FROM services WHERE visit_id IS NOT NULL GROUP BY visit_id),
bill_gastro AS (
    SELECT visit_id, bool_or(coalesce(performing_room_id IN (65, 110, 270, 271, 272)
                                      OR room_id IN (65, 110, 270, 271, 272), false)) AS g
    FROM medicine_bills GROUP BY visit_id)
"""

# Service and medicine lines under the approval rules, before grouping.
APPROVAL_REVENUE_LINES_BODY_SQL = """
SELECT 'service' AS source, s.line_id,
    CAST(v.admitted_at AS DATE) AS admission_date,
    CASE WHEN CAST(v.discharged_at AS DATE) IN (DATE '0001-01-01', DATE '2001-01-01') THEN NULL
         ELSE CAST(v.discharged_at AS DATE) END AS discharge_date,
    CAST(s.performed_at AS DATE) AS service_date,
    CASE WHEN CAST(v.approved_at AS DATE) IN (DATE '0001-01-01', DATE '2001-01-01') THEN NULL
         ELSE CAST(v.approved_at AS DATE) END AS approval_date,
    s.visit_id, v.patient_code, v.patient_name, v.birth_year,
    ref.referrer_code,
    coalesce(ref.referrer_name, 'TỰ ĐẾN') AS referrer_name,
    coalesce(ref.group_name, 'TỰ ĐẾN') AS referrer_group,
    CASE WHEN s.group_id IN (7, 8) THEN 'THUOC' ELSE 'DVKT' END AS category,
    CASE WHEN v.visit_type = 1 THEN 'Ngoại trú' ELSE 'Nội trú' END AS care_type,
    CASE WHEN v.visit_type = 2 THEN 'Nội trú' WHEN coalesce(sg.g, false) THEN 'Tiêu hóa' ELSE 'Đa Khoa' END
        AS specialty,
    CAST(s.total - s.other_source AS DECIMAL(38, 4)) AS revenue,
    CAST(s.insurer_pay AS DECIMAL(38, 4)) AS insurer_pay
FROM services s
JOIN visits v ON v.visit_id = s.visit_id
LEFT JOIN records r ON r.record_id = s.record_id
LEFT JOIN reception_day rd ON rd.visit_id = s.visit_id AND rd.d = CAST(s.performed_at AS DATE)
LEFT JOIN ref ON ref.referrer_id = s.referrer_id
LEFT JOIN svc_gastro sg ON sg.visit_id = s.visit_id
WHERE s.quantity <> 0
  AND v.patient_name NOT LIKE '%TEST%'
  AND r.status IS DISTINCT FROM 0
  AND r.discharge_type IS DISTINCT FROM 7
UNION ALL
SELECT 'medicine' AS source, m.line_id,
    nullif(CASE WHEN b.visit_id <> 0 THEN CAST(v.admitted_at AS DATE) ELSE CAST(b.billed_at AS DATE) END,
           DATE '0001-01-01') AS admission_date,
    CASE
        WHEN CAST(b.finished_at AS DATE) = DATE '0001-01-01' THEN NULL
        WHEN b.visit_id = 0 AND CAST(b.finished_at AS DATE) = DATE '2001-01-01' THEN NULL
        WHEN b.visit_id = 0 THEN CAST(b.finished_at AS DATE)
        WHEN CAST(v.discharged_at AS DATE) IN (DATE '0001-01-01', DATE '2001-01-01') THEN NULL
        ELSE CAST(v.discharged_at AS DATE) END AS discharge_date,
    nullif(CAST(b.billed_at AS DATE), DATE '0001-01-01') AS service_date,
    CASE
        WHEN b.visit_id = 0 THEN nullif(CAST(b.finished_at AS DATE), DATE '0001-01-01')
        WHEN CAST(v.approved_at AS DATE) IN (DATE '0001-01-01', DATE '2001-01-01') THEN NULL
        ELSE CAST(v.approved_at AS DATE) END AS approval_date,
    CASE WHEN b.visit_id = 0 THEN NULL ELSE b.visit_id END AS visit_id,
    v.patient_code, v.patient_name, v.birth_year,
    ref.referrer_code,
    coalesce(ref.referrer_name, 'TỰ ĐẾN') AS referrer_name,
    coalesce(ref.group_name, 'TỰ ĐẾN') AS referrer_group,
    'THUOCKEDON' AS category,
    CASE WHEN v.visit_type = 1 OR b.visit_id = 0 THEN 'Ngoại trú' ELSE 'Nội trú' END AS care_type,
    CASE WHEN v.visit_type = 2 THEN 'Nội trú' WHEN coalesce(bg.g, false) THEN 'Tiêu hóa' ELSE 'Đa Khoa' END
        AS specialty,
    CAST(m.price * m.quantity AS DECIMAL(38, 4)) AS revenue,
    CAST(0 AS DECIMAL(38, 4)) AS insurer_pay
FROM medicines m
JOIN medicine_bills b ON b.bill_id = m.bill_id
    AND b.is_void = 0 AND b.cashiered_at <> TIMESTAMP '0001-01-01 00:00:00'
LEFT JOIN visits v ON b.visit_id <> 0 AND v.visit_id = b.visit_id
LEFT JOIN reception_day rd ON b.visit_id <> 0 AND rd.visit_id = b.visit_id
    AND rd.d = CAST(b.cashiered_at AS DATE)
LEFT JOIN ref ON ref.referrer_id = v.referrer_id
LEFT JOIN bill_gastro bg ON bg.visit_id = b.visit_id
"""

APPROVAL_REVENUE_LINES_SQL = f"""
WITH {COMMON_CTES_SQL}, {APPROVAL_CTES_SQL},
lines AS MATERIALIZED ({APPROVAL_REVENUE_LINES_BODY_SQL})
SELECT * REPLACE (CAST(revenue AS DOUBLE) AS revenue, CAST(insurer_pay AS DOUBLE) AS insurer_pay)
FROM lines
"""

# Summary per 14 keys of lines approved in [${start}, ${end}] or pending.
PAYMENT_APPROVAL_SUMMARY_SQL = f"""
WITH {COMMON_CTES_SQL}, {APPROVAL_CTES_SQL},
lines AS MATERIALIZED ({APPROVAL_REVENUE_LINES_BODY_SQL}),
owned AS MATERIALIZED (
    SELECT x.*, o.salesperson
    FROM lines x
    LEFT JOIN referrer_owners o
        ON o.referrer_code = x.referrer_code AND o.group_name = x.referrer_group
        AND x.admission_date BETWEEN o.valid_from AND coalesce(o.valid_to, ${{open_end}})
    WHERE x.approval_date BETWEEN ${{start}} AND ${{end}} OR x.approval_date IS NULL)
SELECT admission_date, discharge_date, service_date, approval_date, visit_id, patient_code,
       patient_name, birth_year, referrer_name, referrer_group, category, care_type, specialty,
       CAST(sum(revenue) AS DOUBLE) AS revenue,
       CAST(sum(insurer_pay) AS DOUBLE) AS insurer_pay,
       CAST(sum(revenue) - sum(insurer_pay) AS DOUBLE) AS non_insured_revenue,
       salesperson
FROM owned
GROUP BY ALL
"""

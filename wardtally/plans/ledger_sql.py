"""The revenue ledger stated as plain SQL (DuckDB dialect), to check the Spark plans.

Tables are read as views under their own names.  ``${start}`` and
``${end}`` stand for the period bounds as SQL date literals; ``render``
fills them in.
"""

from __future__ import annotations

import datetime as _dt
from string import Template


def render(sql: str, **params) -> str:
    """Fill ``${name}`` slots; dates become ``DATE 'YYYY-MM-DD'`` literals."""
    def lit(v):
        if isinstance(v, _dt.date):
            return f"DATE '{v.isoformat()}'"
        return str(v)
    return Template(sql).substitute({k: lit(v) for k, v in params.items()})


# Shared building blocks: de-duplicated code lists, referrers with their
# group, the first treatment of each record, per-visit specialty flags,
# valid service receipts and reception days.
COMMON_CTES_SQL = """
cat AS (SELECT DISTINCT kind, id, code, name, parent_id FROM catalog),
ref AS (
    SELECT r.id AS referrer_id, r.code AS referrer_code, r.name AS referrer_name, g.name AS group_name
    FROM cat r LEFT JOIN cat g ON g.kind = 'referrer_group' AND g.id = r.parent_id
    WHERE r.kind = 'referrer'),
ranked_treatments AS (
    SELECT t.*, row_number() OVER (
        PARTITION BY record_id
        ORDER BY treated_at ASC NULLS LAST,
                 CASE WHEN request_text IS NULL THEN 0 ELSE 1 END,
                 length(request_text) DESC,
                 treatment_id) AS rn
    FROM treatments t),
first_treatment AS (
    SELECT record_id, treatment_id AS first_treatment_id,
           CASE WHEN length(request_text) > 0 THEN performing_room_id ELSE room_id END AS room_id,
           CASE WHEN length(request_text) > 0 THEN performing_department_id ELSE department_id END AS department_id,
           performing_room_id, performing_department_id, performer_id, assistant_id
    FROM ranked_treatments WHERE rn = 1),
visit_flags AS (
    SELECT visit_id,
           bool_or(coalesce(item_code IN ('DV_0322', '12.0319.1190', '12.0320.1190', 'DV_0318',
                    '10.0549.0494', '15.0151.2036', '10.0555.0494', 'DV_0310', 'DV_0306', 'DV_0314',
                    '27.0273.0473', '13.0115.0650', 'DV_0313', '27.0187.2039', '10.0411.0584.2',
                    'DV_0336'), false)) AS f_surgery,
           bool_or(coalesce(subgroup_id = 100049, false)) AS f_subgroup,
           bool_or(coalesce(performing_room_id IN (65, 110, 270, 271, 272)
                            OR room_id IN (65, 110, 270, 271, 272), false)) AS f_gastro
    FROM services WHERE visit_id IS NOT NULL GROUP BY visit_id),
visit_spec AS (
    SELECT coalesce(v.visit_id, f.visit_id) AS visit_id,
           coalesce(f.f_surgery, false) AS s_flag,
           coalesce(f.f_subgroup, false) AND CAST(v.admitted_at AS DATE) >= DATE '2025-07-01' AS o_flag,
           coalesce(v.visit_type = 2, false) AS i_flag,
           coalesce(f.f_gastro, false) AS g_flag
    FROM visits v FULL JOIN visit_flags f ON f.visit_id = v.visit_id),
valid_invoice AS (
    SELECT invoice_id, amount, discount FROM invoices WHERE invoice_type = 1 AND is_void = 0),
reception_day AS (
    SELECT visit_id, CAST(received_at AS DATE) AS d FROM receptions)
"""

# Valid service lines in ledger form, before any period filter.
SERVICE_REVENUE_LINES_SQL = """
SELECT
    s.line_id,
    CAST(v.admitted_at AS DATE) AS admission_date,
    CAST(s.performed_at AS DATE) AS service_date,
    nullif(CASE
        WHEN v.is_paid = 1 THEN CASE
            WHEN CAST(v.approved_at AS DATE) = DATE '0001-01-01'
                 AND CAST(v.discharged_at AS DATE) = DATE '0001-01-01' THEN CAST(v.cost_updated_at AS DATE)
            WHEN CAST(v.approved_at AS DATE) = DATE '0001-01-01' THEN CAST(v.discharged_at AS DATE)
            ELSE CAST(v.approved_at AS DATE) END
        WHEN v.is_paid IS NULL THEN CAST(v.approved_at AS DATE)
        ELSE NULL END, DATE '0001-01-01') AS discharge_date,
    CASE WHEN v.visit_type = 1 THEN 'Ngoại trú' ELSE 'Nội trú' END AS care_type,
    CASE WHEN s.group_id IN (7, 8) THEN 'THUOC' ELSE 'DVKT' END AS category,
    CASE WHEN v.payer_type = 1 THEN 'BH' ELSE 'DV' END AS visit_payer,
    CASE WHEN rd.visit_id IS NULL THEN 'DTB' ELSE 'KCB' END AS reception_type,
    s.visit_id, v.patient_code, v.patient_name, v.birth_year,
    CASE WHEN v.sex = 2 THEN 'Nữ' ELSE 'Nam' END AS sex,
    v.phone,
    concat_ws(', ', v.ward_name, v.district_name, v.province_name) AS address,
    coalesce(ref.group_name, 'TỰ ĐẾN') AS referrer_group,
    coalesce(ref.referrer_name, 'Tự đến') AS referrer_name,
    od.name AS ordering_department, orm.name AS ordering_room,
    pd.name AS performing_department, prm.name AS performing_room,
    ft.assistant_id AS ordering_doctor_id, odoc.name AS ordering_doctor,
    s.performer_id AS performer_id, pdoc.name AS performer,
    s.item_code, s.item_name,
    CASE WHEN s.payer_type = 3 THEN 'BH' ELSE 'DV' END AS line_payer,
    coalesce(sg.code, g.code) AS subgroup_code,
    coalesce(sg.name, g.name) AS subgroup_name,
    g.code AS group_code,
    CAST(s.total - s.other_source AS DOUBLE) - share.v AS revenue,
    CAST(s.other_source AS DOUBLE) AS discount,
    CAST(s.total AS DOUBLE) AS total,
    CAST(s.insurer_pay AS DOUBLE) AS insurer_pay,
    CAST(s.copay AS DOUBLE) AS copay,
    CAST(s.self_pay AS DOUBLE) - share.v AS patient_pay,
    CASE WHEN v.is_paid = 1 THEN 'Đã nộp' ELSE 'Chưa nộp' END AS paid_state,
    CASE WHEN sp.s_flag THEN 'Phẫu thuật' WHEN sp.o_flag THEN 'Ngoại phẫu'
         WHEN sp.i_flag THEN 'Nội trú' WHEN sp.g_flag THEN 'Tiêu hóa' ELSE 'Đa Khoa' END AS specialty,
    s.discount_reason,
    ref.referrer_code
FROM services s
JOIN visits v ON v.visit_id = s.visit_id
JOIN visit_spec sp ON sp.visit_id = s.visit_id
LEFT JOIN records r ON r.record_id = s.record_id
LEFT JOIN valid_invoice i ON i.invoice_id = s.invoice_id
CROSS JOIN LATERAL (SELECT coalesce(CASE WHEN CAST(i.amount AS DOUBLE) <> 0
        THEN CAST(s.patient_amount AS DOUBLE) * CAST(i.discount AS DOUBLE) / CAST(i.amount AS DOUBLE) END,
        0.0) AS v) share
LEFT JOIN reception_day rd ON rd.visit_id = s.visit_id AND rd.d = CAST(s.performed_at AS DATE)
LEFT JOIN first_treatment ft ON ft.record_id = s.record_id
LEFT JOIN ref ON ref.referrer_id = s.referrer_id
LEFT JOIN cat g ON g.kind = 'service_group' AND g.id = s.group_id
LEFT JOIN cat sg ON sg.kind = 'service_subgroup' AND sg.id = s.subgroup_id
LEFT JOIN cat od ON od.kind = 'department' AND od.id = ft.department_id
LEFT JOIN cat orm ON orm.kind = 'room' AND orm.id = ft.room_id
LEFT JOIN cat pd ON pd.kind = 'department' AND pd.id = s.performing_department_id
LEFT JOIN cat prm ON prm.kind = 'room' AND prm.id = s.performing_room_id
LEFT JOIN cat odoc ON odoc.kind = 'staff' AND odoc.id = ft.assistant_id
LEFT JOIN cat pdoc ON pdoc.kind = 'staff' AND pdoc.id = s.performer_id
WHERE s.quantity <> 0
  AND v.patient_name NOT LIKE '%TEST%'
  AND r.status IS DISTINCT FROM 0
  AND r.discharge_type IS DISTINCT FROM 7
"""

# Lines of cashiered medicine bills in ledger form, before any period filter.
MEDICINE_REVENUE_LINES_SQL = """
SELECT
    m.line_id,
    nullif(CASE WHEN b.visit_id <> 0 THEN CAST(v.admitted_at AS DATE) ELSE CAST(b.billed_at AS DATE) END,
           DATE '0001-01-01') AS admission_date,
    nullif(CAST(b.billed_at AS DATE), DATE '0001-01-01') AS service_date,
    nullif(CASE WHEN CAST(b.cashiered_at AS DATE) = DATE '0001-01-01' THEN CAST(b.finished_at AS DATE)
                ELSE CAST(b.cashiered_at AS DATE) END, DATE '0001-01-01') AS discharge_date,
    CASE WHEN v.visit_type = 1 OR b.visit_id = 0 THEN 'Ngoại trú' ELSE 'Nội trú' END AS care_type,
    'THUOC' AS category,
    CASE WHEN v.payer_type = 1 THEN 'BH' ELSE 'DV' END AS visit_payer,
    CASE WHEN b.visit_id = 0 THEN 'THUOCLE' WHEN rd.visit_id IS NULL THEN 'DTB' ELSE 'KCB' END AS reception_type,
    CASE WHEN b.visit_id = 0 THEN NULL ELSE b.visit_id END AS visit_id,
    v.patient_code, v.patient_name, v.birth_year,
    CASE WHEN v.sex = 2 THEN 'Nữ' ELSE 'Nam' END AS sex,
    v.phone,
    concat_ws(', ', v.ward_name, v.district_name, v.province_name) AS address,
    coalesce(ref.group_name, 'Tự đến') AS referrer_group,
    coalesce(ref.referrer_name, 'Tự đến') AS referrer_name,
    od.name AS ordering_department, orm.name AS ordering_room,
    pd.name AS performing_department, prm.name AS performing_room,
    tf.assistant_id AS ordering_doctor_id, odoc.name AS ordering_doctor,
    tf.performer_id AS performer_id, pdoc.name AS performer,
    m.item_code, m.item_name,
    'DV' AS line_payer, 'THUOC' AS subgroup_code, 'THUOC' AS subgroup_name, 'THUOC' AS group_code,
    CAST(m.price * m.quantity AS DOUBLE) AS revenue,
    0.0 AS discount,
    CAST(m.price * m.quantity AS DOUBLE) AS total,
    0.0 AS insurer_pay, 0.0 AS copay,
    CAST(m.price * m.quantity AS DOUBLE) AS patient_pay,
    CASE WHEN v.is_approved = 1 THEN 'Đã nộp' ELSE 'Chưa nộp' END AS paid_state,
    CASE WHEN sp.i_flag THEN 'Nội trú' WHEN sp.s_flag THEN 'Phẫu thuật' WHEN sp.o_flag THEN 'Ngoại phẫu'
         WHEN sp.g_flag THEN 'Tiêu hóa' ELSE 'Đa Khoa' END AS specialty,
    CAST(NULL AS VARCHAR) AS discount_reason,
    ref.referrer_code
FROM medicines m
JOIN medicine_bills b ON b.bill_id = m.bill_id
    AND b.is_void = 0 AND b.cashiered_at <> TIMESTAMP '0001-01-01 00:00:00'
LEFT JOIN visits v ON b.visit_id <> 0 AND v.visit_id = b.visit_id
LEFT JOIN visit_spec sp ON b.visit_id <> 0 AND sp.visit_id = b.visit_id
LEFT JOIN reception_day rd ON b.visit_id <> 0 AND rd.visit_id = b.visit_id
    AND rd.d = CAST(b.cashiered_at AS DATE)
LEFT JOIN (SELECT t.treatment_id, f.* FROM treatments t JOIN first_treatment f ON f.record_id = t.record_id) tf
    ON tf.treatment_id = b.treatment_id
LEFT JOIN ref ON ref.referrer_id = v.referrer_id
LEFT JOIN cat od ON od.kind = 'department' AND od.id = tf.department_id
LEFT JOIN cat orm ON orm.kind = 'room' AND orm.id = tf.room_id
LEFT JOIN cat pd ON pd.kind = 'department' AND pd.id = tf.performing_department_id
LEFT JOIN cat prm ON prm.kind = 'room' AND prm.id = tf.performing_room_id
LEFT JOIN cat odoc ON odoc.kind = 'staff' AND odoc.id = tf.assistant_id
LEFT JOIN cat pdoc ON pdoc.kind = 'staff' AND pdoc.id = tf.performer_id
"""

# CTEs ending in ``ledger``: the 40-column ledger of lines admitted in
# [${start}, ${end}], one copy per owner whose range covers the admission day.
LEDGER_CTES_SQL = f"""
{COMMON_CTES_SQL},
lines AS MATERIALIZED ({SERVICE_REVENUE_LINES_SQL}
    UNION ALL BY NAME
    {MEDICINE_REVENUE_LINES_SQL}),
ledger AS MATERIALIZED (
    SELECT x.* EXCLUDE (line_id, referrer_code), o.salesperson
    FROM lines x
    LEFT JOIN referrer_owners o
        ON o.referrer_code = x.referrer_code AND o.group_name = x.referrer_group
        AND x.admission_date BETWEEN o.valid_from AND coalesce(o.valid_to, ${{end}})
    WHERE x.admission_date BETWEEN ${{start}} AND ${{end}})
"""

REVENUE_LEDGER_SQL = f"WITH {LEDGER_CTES_SQL}\nSELECT * FROM ledger"

# The treating-doctor variant: service lines name the first treatment's performer.
REVENUE_LEDGER_TREATING_DOCTOR_SQL = REVENUE_LEDGER_SQL.replace(
    "s.performer_id AS performer_id, pdoc.name AS performer",
    "ft.performer_id AS performer_id, pdoc.name AS performer").replace(
    "LEFT JOIN cat pdoc ON pdoc.kind = 'staff' AND pdoc.id = s.performer_id",
    "LEFT JOIN cat pdoc ON pdoc.kind = 'staff' AND pdoc.id = ft.performer_id")

SERVICE_REVENUE_LINES_FULL_SQL = f"WITH {COMMON_CTES_SQL}\n{SERVICE_REVENUE_LINES_SQL}"
MEDICINE_REVENUE_LINES_FULL_SQL = f"WITH {COMMON_CTES_SQL}\n{MEDICINE_REVENUE_LINES_SQL}"

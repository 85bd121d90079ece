"""Follow-up cohorts stated as plain SQL (DuckDB dialect), to check the Spark plans.

``${start}`` and ``${end}`` are filled by ``ledger_sql.render``.
"""

# Per-visit inputs of both cohorts: callable visits (usable phone, not a
# health check) with names, text and look-ups.
FOLLOWUP_CTES_SQL = """
cat AS (SELECT DISTINCT kind, id, code, name, parent_id FROM catalog),
ref AS (
    SELECT r.id AS referrer_id, r.code AS referrer_code, r.name AS referrer_name, g.name AS group_name
    FROM cat r LEFT JOIN cat g ON g.kind = 'referrer_group' AND g.id = r.parent_id
    WHERE r.kind = 'referrer'),
staff AS (SELECT id, name FROM cat WHERE kind = 'staff'),
callable AS (
    SELECT v.*, ref.referrer_name, ref.group_name AS referrer_group,
           v.main_icd10 || '-' || v.main_diagnosis AS main_dx,
           v.other_icd10 || '-' || v.other_diagnosis AS other_dx,
           w.name AS ward, d.name AS district, p.name AS province
    FROM visits v
    LEFT JOIN ref ON ref.referrer_id = v.referrer_id
    LEFT JOIN cat w ON w.kind = 'ward' AND w.id = v.ward_id
    LEFT JOIN cat d ON d.kind = 'district' AND d.id = v.district_id
    LEFT JOIN cat p ON p.kind = 'province' AND p.id = v.province_id
    WHERE trim(v.phone) <> ''
      AND NOT contains(lower(ref.group_name), lower('khám sức khỏe'))
      AND lower(v.main_icd10 || '-' || v.main_diagnosis) <> lower('Z00.0-Khám sức khỏe tổng quát')),
max_assistant AS (
    SELECT x.visit_id, s.name AS assistant
    FROM (SELECT visit_id, max(assistant_id) AS aid FROM treatments GROUP BY visit_id) x
    LEFT JOIN staff s ON s.id = x.aid),
rx_items AS (
    SELECT DISTINCT s.visit_id,
        m.item_name || ': ' ||
        CASE WHEN CAST(s.drug_quantity AS VARCHAR) LIKE '%.%'
             THEN rtrim(rtrim(CAST(s.drug_quantity AS VARCHAR), '0'), '.')
             ELSE CAST(s.drug_quantity AS VARCHAR) END ||
        ' viên ' || s.drug_usage || ' (' || s.drug_route || ')' AS item
    FROM services s
    JOIN (SELECT DISTINCT item_id, item_name FROM medicines WHERE item_name IS NOT NULL) m
        ON m.item_id = s.item_id
    WHERE s.drug_master_id IS NOT NULL AND s.drug_usage IS NOT NULL AND s.drug_route IS NOT NULL
      AND s.drug_quantity > 0),
rx AS (
    SELECT visit_id, string_agg(item, '; ' ORDER BY item COLLATE "binary") AS prescription
    FROM rx_items GROUP BY visit_id),
exam_reason AS (
    SELECT e.record_id, e.reason FROM exams e
    WHERE e.exam_id = (SELECT min(x.exam_id) FROM exams x WHERE x.record_id = e.record_id)),
first_appt AS (
    SELECT a.record_id, a.created_by, CAST(a.due_at AS DATE) AS due_date
    FROM appointments a
    JOIN (SELECT record_id, min(appointment_id) AS aid FROM appointments GROUP BY record_id) f
        ON f.aid = a.appointment_id)
"""

FOLLOWUP_BOOKED_BODY_SQL = """
SELECT DISTINCT
    CAST(c.admitted_at AS DATE) AS visit_date,
    nullif(CASE
        WHEN c.is_paid = 1 THEN CASE
            WHEN CAST(c.approved_at AS DATE) = DATE '0001-01-01'
                 AND CAST(c.discharged_at AS DATE) = DATE '0001-01-01' THEN CAST(c.cost_updated_at AS DATE)
            WHEN CAST(c.approved_at AS DATE) = DATE '0001-01-01' THEN CAST(c.discharged_at AS DATE)
            ELSE CAST(c.approved_at AS DATE) END
        WHEN c.is_paid IS NULL THEN CAST(c.approved_at AS DATE)
        ELSE NULL END, DATE '0001-01-01') AS discharge_date,
    room.name AS room,
    doc.name AS doctor,
    ma.assistant,
    c.visit_id, c.patient_code, c.referrer_name, c.referrer_group, c.patient_name,
    CASE WHEN c.sex = 1 THEN 'Nam' WHEN c.sex = 2 THEN 'Nữ' ELSE '' END AS sex,
    c.birth_year, c.phone,
    coalesce(c.ward, '') || '-' || coalesce(c.district, '') || '-' || coalesce(c.province, '') AS address,
    c.other_dx AS other_diagnosis, c.main_dx AS main_diagnosis,
    CAST(NULL AS VARCHAR) AS segment_code, CAST(NULL AS VARCHAR) AS segment_name,
    CAST(a.due_at AS DATE) AS appointment_date,
    r.advice,
    a.created_by AS booked_by_id,
    fb.name AS booked_by,
    r.test_summary,
    rx.prescription,
    er.reason AS visit_reason,
    'https://results.example.invalid/treatment?uid=' || sha256(CAST(c.patient_id AS VARCHAR)) AS result_link
FROM appointments a
JOIN callable c ON c.visit_id = a.visit_id
LEFT JOIN cat room ON room.kind = 'room' AND room.id = a.room_id
LEFT JOIN records r ON r.record_id = a.record_id
LEFT JOIN staff doc ON doc.id = r.assistant_id
LEFT JOIN max_assistant ma ON ma.visit_id = c.visit_id
LEFT JOIN first_appt fa ON fa.record_id = c.exam_record_id
LEFT JOIN staff fb ON fb.id = fa.created_by
LEFT JOIN rx ON rx.visit_id = c.visit_id
LEFT JOIN exam_reason er ON er.record_id = c.exam_record_id
WHERE CAST(a.created_at AS DATE) BETWEEN ${start} AND ${end}
"""

FOLLOWUP_UNBOOKED_BODY_SQL = """
SELECT DISTINCT
    CAST(c.admitted_at AS DATE) AS visit_date,
    CASE WHEN CAST(c.discharged_at AS DATE) = DATE '0001-01-01' THEN NULL
         ELSE CAST(c.discharged_at AS DATE) END AS discharge_date,
    room.name AS room,
    doc.name AS doctor,
    ma.assistant,
    c.visit_id, c.patient_code, c.referrer_name, c.referrer_group, c.patient_name,
    CASE WHEN c.sex = 1 THEN 'Nam' WHEN c.sex = 2 THEN 'Nữ' ELSE '' END AS sex,
    c.birth_year, c.phone,
    concat_ws(', ', c.ward, c.district, c.province) AS address,
    c.other_dx AS other_diagnosis, c.main_dx AS main_diagnosis,
    CAST(NULL AS VARCHAR) AS segment_code, CAST(NULL AS VARCHAR) AS segment_name,
    fa.due_date AS appointment_date,
    r.advice,
    fa.created_by AS booked_by_id,
    fb.name AS booked_by,
    r.test_summary,
    rx.prescription,
    er.reason AS visit_reason,
    'https://results.example.invalid/treatment?uid=' || sha256(CAST(c.patient_id AS VARCHAR)) AS result_link
FROM callable c
LEFT JOIN records r ON r.record_id = c.exam_record_id
LEFT JOIN cat room ON room.kind = 'room' AND room.id = c.exam_room_id
LEFT JOIN staff doc ON doc.id = r.assistant_id
LEFT JOIN max_assistant ma ON ma.visit_id = c.visit_id
LEFT JOIN first_appt fa ON fa.record_id = c.exam_record_id
LEFT JOIN staff fb ON fb.id = fa.created_by
LEFT JOIN rx ON rx.visit_id = c.visit_id
LEFT JOIN exam_reason er ON er.record_id = c.exam_record_id
WHERE CAST(c.admitted_at AS DATE) BETWEEN ${start} AND ${end}
  AND r.status IS DISTINCT FROM 0
  AND NOT EXISTS (SELECT 1 FROM appointments a WHERE a.visit_id = c.visit_id
                  AND CAST(a.created_at AS DATE) BETWEEN ${start} AND ${end})
"""

FOLLOWUP_BOOKED_SQL = f"WITH {FOLLOWUP_CTES_SQL}\n{FOLLOWUP_BOOKED_BODY_SQL}"
FOLLOWUP_UNBOOKED_SQL = f"WITH {FOLLOWUP_CTES_SQL}\n{FOLLOWUP_UNBOOKED_BODY_SQL}"
FOLLOWUP_LIST_SQL = f"""
WITH {FOLLOWUP_CTES_SQL},
both_cohorts AS MATERIALIZED ({FOLLOWUP_BOOKED_BODY_SQL} UNION ALL {FOLLOWUP_UNBOOKED_BODY_SQL})
SELECT * FROM both_cohorts ORDER BY visit_date ASC NULLS LAST, visit_id ASC NULLS LAST
"""

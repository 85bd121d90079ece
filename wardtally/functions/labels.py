"""Printed labels and site codes.

The reports print Vietnamese labels exactly as the hospital's own sheets do,
so they are constants here, in one place, in NFC form.
"""

import datetime as _dt

# Care type, by visit type (1 outpatient, anything else inpatient).
OUTPATIENT = "Ngoại trú"
INPATIENT = "Nội trú"

# Payer labels: insured and self-paid.
INSURED = "BH"
SELF_PAID = "DV"

# Sex labels.
MALE = "Nam"
FEMALE = "Nữ"

# Paid / approved state labels (same two words for both flags).
PAID = "Đã nộp"
UNPAID = "Chưa nộp"

# Line categories: medicine (ledger), prescribed medicine (approval),
# retail medicine (reception type of over-the-counter sales), procedure.
MEDICINE = "THUOC"
PRESCRIBED_MEDICINE = "THUOCKEDON"
RETAIL_MEDICINE = "THUOCLE"
PROCEDURE = "DVKT"

# Reception type: received at the front desk on the service day or not.
SAME_DAY_RECEPTION = "KCB"
NO_SAME_DAY_RECEPTION = "DTB"

# Walk-in labels for a missing referrer: title case and upper case spellings,
# both printed by the reports.
WALK_IN = "Tự đến"
WALK_IN_UPPER = "TỰ ĐẾN"

# Specialty labels.
SURGERY = "Phẫu thuật"
OUTPATIENT_SURGERY = "Ngoại phẫu"
INPATIENT_SPECIALTY = "Nội trú"
GASTRO = "Tiêu hóa"
GENERAL = "Đa Khoa"

# Health-check screening: referrer group text (matched as a substring,
# ignoring case) and the routine check-up diagnosis (matched whole).
HEALTH_CHECK_GROUP = "khám sức khỏe"
HEALTH_CHECK_DIAGNOSIS = "Z00.0-Khám sức khỏe tổng quát"

# Word printed between a prescribed quantity and its usage ("tablet").
TABLET_WORD = "viên"

# Service groups that hold medicine.
MEDICINE_GROUP_IDS = (7, 8)
# Visit payer code and line payer code meaning "insured".
INSURED_VISIT_PAYER = 1
INSURED_LINE_PAYER = 3

# Service codes that count as surgery.
SURGERY_CODES = (
    "DV_0322", "12.0319.1190", "12.0320.1190", "DV_0318", "10.0549.0494",
    "15.0151.2036", "10.0555.0494", "DV_0310", "DV_0306", "DV_0314",
    "27.0273.0473", "13.0115.0650", "DV_0313", "27.0187.2039",
    "10.0411.0584.2", "DV_0336",
)
# Outpatient surgery: lines of this subgroup, for admissions from this day on.
OUTPATIENT_SURGERY_SUBGROUP = 100049
OUTPATIENT_SURGERY_FROM = _dt.date(2025, 7, 1)
# Gastroenterology rooms (ordering or performing).
GASTRO_ROOMS = (65, 110, 270, 271, 272)
# Inpatient visit type.
INPATIENT_VISIT_TYPE = 2

# Record codes excluded from the ledger: cancelled status, discharge type.
CANCELLED_RECORD_STATUS = 0
EXCLUDED_DISCHARGE_TYPE = 7

# Placeholder days meaning "not yet": the first, and the second one used by
# the approval rules.
NOT_YET_DAY = _dt.date(1, 1, 1)
NOT_YET_DAY_2001 = _dt.date(2001, 1, 1)

# Visit id of retail (over-the-counter) medicine bills.
RETAIL_VISIT_ID = 0

# Invoice type of service payments, and the not-voided flag.
SERVICE_PAYMENT_INVOICE = 1

# Open end of ownership ranges under the approval rules.
APPROVAL_OPEN_END = _dt.date(2025, 12, 31)

# Default base of the patient results link.
RESULT_LINK_BASE = "https://results.example.invalid/treatment?uid="

"""Medicine bills and lines: cashiered bills, amounts and bill dates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import labels as L
from ..functions.expressions import date_lit, day, null_if_days, timestamp_lit

NOT_YET_TIME = _dt.datetime(1, 1, 1, 0, 0, 0)
BILL_COLUMNS = ("bill_id", "visit_id", "treatment_id", "billed_at", "cashiered_at", "finished_at")


def cashiered_medicine_bills(bills: DataFrame) -> DataFrame:
    """Bills not voided whose cashier time is not exactly the placeholder midnight."""
    not_yet = timestamp_lit(NOT_YET_TIME)
    return bills.filter((F.col("is_void") == 0) & (F.col("cashiered_at") != not_yet)).select(*BILL_COLUMNS)


def line_amount() -> Column:
    return (F.col("price") * F.col("quantity")).cast("double")


def cashiered_medicine_lines(medicines: DataFrame, bills: DataFrame) -> DataFrame:
    """Lines of cashiered bills (each line once), with amount = price x quantity."""
    valid = cashiered_medicine_bills(bills).select("bill_id")
    return (medicines.join(valid, on="bill_id", how="left_semi")
            .select("line_id", "bill_id", "item_id", "item_code", "item_name",
                    line_amount().alias("amount")))


def is_retail() -> Column:
    return F.col("visit_id") == L.RETAIL_VISIT_ID


def cashier_on_not_yet_day() -> Column:
    """Cashier time on 0001-01-01 with a time of day: the cashier step was skipped."""
    return day("cashiered_at") == date_lit(L.NOT_YET_DAY)


def ledger_bill_dates(admitted_at: str = "v_admitted_at") -> dict[str, Column]:
    """Admission, service and discharge days of a bill under the ledger rules.

    Expects bill columns and the visit's admission time as ``admitted_at``
    (NULL for retail bills and unknown visits).
    """
    admission = F.when(is_retail(), day("billed_at")).otherwise(day(admitted_at))
    discharge = F.when(cashier_on_not_yet_day(), day("finished_at")).otherwise(day("cashiered_at"))
    sentinel = [L.NOT_YET_DAY]
    return {"admission_date": null_if_days(admission, sentinel),
            "service_date": null_if_days(day("billed_at"), sentinel),
            "discharge_date": null_if_days(discharge, sentinel)}


def approval_bill_dates(discharged_at: str = "v_discharged_at",
                        approved_at: str = "v_approved_at") -> dict[str, Column]:
    """Discharge and approval days of a bill under the payment-approval rules.

    Retail bills use the finish day; others the visit's days, with both
    placeholders removed.  A finish on 0001-01-01 voids the discharge day of
    any bill.
    """
    both = [L.NOT_YET_DAY, L.NOT_YET_DAY_2001]
    finished = day("finished_at")
    visit_discharge = null_if_days(day(discharged_at), both)
    discharge = (F.when(finished == date_lit(L.NOT_YET_DAY), F.lit(None).cast("date"))
                 .when(is_retail() & (finished == date_lit(L.NOT_YET_DAY_2001)), F.lit(None).cast("date"))
                 .when(is_retail(), finished)
                 .otherwise(visit_discharge))
    approval = (F.when(is_retail(), null_if_days(finished, [L.NOT_YET_DAY]))
                .otherwise(null_if_days(day(approved_at), both)))
    return {"discharge_date": null_if_days(discharge, [L.NOT_YET_DAY_2001]),
            "approval_date": approval}


def with_bill_visit(bills: DataFrame, visits: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Left join the bill's visit columns as ``v_*``; retail bills never look up a visit.

    Retail bills all share visit id 0.  Sending them through the visit join
    would put every retail bill in one task, so they bypass it.
    """
    v = visits.select("visit_id", *[F.col(c).alias(f"v_{c}") for c in cols])
    visit_bills = bills.filter(~is_retail()).join(v, on="visit_id", how="left")
    retail = bills.filter(is_retail()).select(
        "*", *[F.lit(None).cast(visits.schema[c].dataType).alias(f"v_{c}") for c in cols])
    return visit_bills.unionByName(retail)


def medicine_bill_dates_ledger(bills: DataFrame, visits: DataFrame) -> DataFrame:
    b = with_bill_visit(cashiered_medicine_bills(bills), visits, ("admitted_at",))
    return b.select("bill_id", *[c.alias(n) for n, c in ledger_bill_dates().items()])


def medicine_bill_dates_approval(bills: DataFrame, visits: DataFrame) -> DataFrame:
    b = with_bill_visit(cashiered_medicine_bills(bills), visits, ("discharged_at", "approved_at"))
    return b.select("bill_id", *[c.alias(n) for n, c in approval_bill_dates().items()])

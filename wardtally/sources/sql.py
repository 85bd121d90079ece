"""Run report SQL text over the source tables with the period bound as parameters."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StringType, StructField, StructType

from ..schemas import CHANGE_LOGS, TABLES
from .tables import Tables, scan_table, table_exists

# Example report text: service revenue per service day of the period, with
# the period bounds as named parameters.
DAILY_SERVICE_REVENUE_SQL = """
SELECT to_date(performed_at) AS service_date,
       count(*) AS lines,
       CAST(sum(total - other_source) AS DOUBLE) AS revenue
FROM services
WHERE to_date(performed_at) BETWEEN :start AND :end
  AND quantity <> 0
GROUP BY to_date(performed_at)
"""

# In a report text these stand for the first and the last day of the period, as YYYY-MM-DD.
PERIOD_START, PERIOD_END = "date_start_scan_placeholder", "date_end_scan_placeholder"

# Example report text: service and other receipts of the period that were not voided.
VALID_RECEIPTS_SQL = f"""
SELECT invoice_id, visit_id, invoice_type, amount, invoiced_at
FROM invoices
WHERE is_void = 0 AND CAST(invoiced_at AS DATE) BETWEEN '{PERIOD_START}' AND '{PERIOD_END}'
"""


def register_views(t: Tables, prefix: str = "") -> None:
    """Expose the source tables to SQL under their names (session-scoped temp views)."""
    for name in TABLES:
        t[name].createOrReplaceTempView(f"{prefix}{name}")
    for name in CHANGE_LOGS:
        if table_exists(t.spark, t.location, name):
            scan_table(t.spark, t.location, name, CHANGE_LOGS[name]).createOrReplaceTempView(f"{prefix}{name}")


def sql_for_period(t: Tables, sql: str, start: _dt.date, end: _dt.date) -> DataFrame:
    """Run ``sql`` with ``:start`` and ``:end`` bound as date parameters (never spliced as text)."""
    register_views(t)
    return t.spark.sql(sql, args={k: F.expr(f"DATE '{v.isoformat()}'") for k, v in (("start", start), ("end", end))})


def report_text_for_period(t: Tables, sql: str, start: _dt.date, end: _dt.date) -> DataFrame:
    """Run a report text in which the two placeholders stand for the period's first and last day.

    Untyped NULL columns become text, so that any result can be stored.
    """
    register_views(t)
    rows = t.spark.sql(sql.replace(PERIOD_START, start.isoformat()).replace(PERIOD_END, end.isoformat()))
    return rows.to(StructType([StructField(f.name, StringType() if isinstance(f.dataType, NullType) else f.dataType)
                               for f in rows.schema.fields]))

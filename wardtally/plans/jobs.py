"""Report jobs: run reports for their periods and load their targets.

Each report evaluates its whole period in one Spark plan and is written to
its own target; a failure in any report fails the job.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ..functions.export import date_columns, dates_to_text
from ..functions.periods import report_period_bounds
from ..session import checkpoint_dir
from ..sinks import batches, targets
from ..sources.sql import report_text_for_period
from ..sources.tables import Tables
from . import approval, followup, ledger

log = logging.getLogger(__name__)

REPORTS: dict[str, Callable[[Tables, _dt.date, _dt.date], DataFrame]] = {
    "revenue_ledger": ledger.revenue_ledger,
    "payment_approval": approval.payment_approval_summary,
    "followup_list": followup.followup_list,
}
DEFAULT_ORDER = ("revenue_ledger", "payment_approval", "followup_list")

RUN_SCHEMA = StructType([StructField("position", IntegerType(), False),
                         StructField("report", StringType(), False),
                         StructField("rows", LongType(), False)])


@dataclass(frozen=True)
class ReportSettings:
    period_strategy: str = "month_to_date"
    load_strategy: str = "overwrite"


def load_report(df: DataFrame, target: str, load_strategy: str) -> int:
    """Load ``df`` by strategy and return the number of rows it added to the target."""
    spark = df.sparkSession
    if load_strategy == "append":
        before = targets.target_row_count(spark, target)
        targets.load_append(df, target)
        return targets.target_row_count(spark, target) - before
    if load_strategy == "overwrite":
        targets.load_overwrite(df, target)
        return targets.target_row_count(spark, target)
    raise ValueError(f"unknown load strategy {load_strategy!r}")


def run_reports(t: Tables, names: Iterable[str], today: _dt.date, targets_root: str,
                settings: Mapping[str, ReportSettings] | None = None) -> DataFrame:
    """Run the named reports in order (unknown names skipped, repeats run again).

    Returns one row per run: position, report name and rows loaded.
    """
    settings = settings or {}
    runs = []
    for name in names:
        if name not in REPORTS:
            log.info("skipping unknown report %s", name)
            continue
        conf = settings.get(name, ReportSettings())
        start, end = report_period_bounds(conf.period_strategy, today)
        rows = load_report(REPORTS[name](t, start, end), f"{targets_root}/{name}", conf.load_strategy)
        log.info("report %s for %s..%s: %d rows", name, start, end, rows)
        runs.append((len(runs) + 1, name, int(rows)))
    return t.spark.createDataFrame(runs, RUN_SCHEMA)


def run_all_reports(t: Tables, today: _dt.date, targets_root: str,
                    settings: Mapping[str, ReportSettings] | None = None) -> DataFrame:
    return run_reports(t, DEFAULT_ORDER, today, targets_root, settings)


def load_sql_report(t: Tables, sql: str, today: _dt.date, target: str,
                    settings: ReportSettings = ReportSettings()) -> int:
    """Run a user's own report text for its period and load the result, dates as text.

    Any load strategy but ``append`` overwrites.  If the text fails, the
    target keeps its rows.  Returns the number of rows loaded.
    """
    start, end = report_period_bounds(settings.period_strategy, today)
    strategy = "append" if settings.load_strategy == "append" else "overwrite"
    return load_report(dates_to_text(report_text_for_period(t, sql, start, end)), target, strategy)


def export_text_reports(t: Tables, start: _dt.date, end: _dt.date, targets_root: str) -> DataFrame:
    """Write all reports of the period with dates as text, each to its own target.

    Returns how often each report, date column and date was exported, counted
    in the targets.
    """
    counts = []
    for name in DEFAULT_ORDER:
        report, path = REPORTS[name](t, start, end), f"{targets_root}/{name}"
        targets.load_overwrite(dates_to_text(report), path)
        dates = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("date_text"))
                                    for c in date_columns(report)])).alias("exported")
        counts.append(targets.read_target(t.spark, path).select(dates).groupBy("exported")
                      .agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("report"), "exported.column_name", "exported.date_text", "rows"))
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def ledger_load_by_batch(t: Tables, start: _dt.date, end: _dt.date, target: str, days: int = 5,
                         resume: bool = False) -> DataFrame:
    """Ledger of the period written partitioned by date slice; rows per non-empty slice."""
    return batches.load_by_slice(lambda low, high: ledger.revenue_ledger(t, low, high), "admission_date", start, end,
                                 days, target, resume=resume)


def payment_approval_load_by_batch(t: Tables, start: _dt.date, end: _dt.date, target: str,
                                   days: int = 5) -> DataFrame:
    """Approval summary partitioned by approval-date slice, pending rows in one partition."""
    return batches.load_by_slice(
        lambda low, high: approval.payment_approval_summary(t, low, high, pending=low == start), "approval_date",
        start, end, days, target, pending=True)


def ledger_append_today(t: Tables, today: _dt.date, target: str) -> DataFrame:
    """Daily run: append today's ledger rows; returns the rows appended, as stored before the append."""
    checkpoint_dir(t.spark)
    rows = ledger.revenue_ledger(t, today, today).checkpoint()
    targets.load_append(rows, target)
    return rows


def ledger_reload_previous_month(t: Tables, today: _dt.date, target: str) -> DataFrame:
    """Monthly rerun: replace the target with the previous month's ledger."""
    start, end = report_period_bounds("previous_month", today)
    targets.load_overwrite(ledger.revenue_ledger(t, start, end), target)
    return targets.read_target(t.spark, target)


def ledger_month_partition_replace(t: Tables, month: _dt.date, target: str) -> DataFrame:
    """Upsert one admission month of the ledger into a month-partitioned target."""
    first = month.replace(day=1)
    nxt = (first.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    rows = ledger.revenue_ledger(t, first, nxt - _dt.timedelta(days=1)).withColumn(
        "admission_month", F.lit(first.isoformat()).cast("date"))
    targets.replace_partition(rows, target, "admission_month", first.isoformat())
    return targets.read_target(t.spark, target).select(*ledger.LEDGER_COLUMNS)

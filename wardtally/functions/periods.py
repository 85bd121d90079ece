"""Reporting periods and fixed-length date slices.

A period is a closed pair of dates.  It is derived from a strategy and an
explicit ``today`` (never the machine clock), and applied to a timestamp or
date column by calendar day, both ends included.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .expressions import ColumnOrName, col, date_lit, day

STRATEGIES = ("today_only", "month_to_date", "previous_month")


def report_period_bounds(strategy: str, today: _dt.date) -> tuple[_dt.date, _dt.date]:
    """[start, end] of a report period.

    ``today_only``: today.  ``month_to_date``: first of this month to today.
    ``previous_month``: the whole previous calendar month.  Any other name
    falls back to today.
    """
    if strategy == "month_to_date":
        return today.replace(day=1), today
    if strategy == "previous_month":
        last = today.replace(day=1) - _dt.timedelta(days=1)
        return last.replace(day=1), last
    return today, today


def in_period(c: ColumnOrName, start: _dt.date, end: _dt.date) -> Column:
    """Calendar day of ``c`` within [start, end]; NULL never qualifies."""
    return day(c).between(date_lit(start), date_lit(end))


def filter_period(df: DataFrame, c: ColumnOrName, start: _dt.date, end: _dt.date) -> DataFrame:
    return df.filter(in_period(c, start, end))


def check_slice_days(days: int) -> int:
    if not isinstance(days, int) or days <= 0:
        raise ValueError(f"slice length must be a positive number of days, got {days!r}")
    return days


def slice_start(d: ColumnOrName, start: _dt.date, days: int) -> Column:
    """First day of the ``days``-long slice, counted from ``start``, holding day ``d``."""
    check_slice_days(days)
    offset = F.floor(F.datediff(col(d), date_lit(start)) / F.lit(days)) * F.lit(days)
    return F.date_add(date_lit(start), offset.cast("int"))


def slice_end(batch_start: ColumnOrName, end: _dt.date, days: int) -> Column:
    check_slice_days(days)
    return F.least(F.date_add(col(batch_start), days - 1), date_lit(end))


def assign_date_batch(df: DataFrame, date_col: ColumnOrName, start: _dt.date,
                      end: _dt.date, days: int = 5) -> DataFrame:
    """Label rows with ``batch_start``/``batch_end`` of their day's slice.

    Slices run consecutively from ``start``; only the last may be shorter.
    Rows are expected to lie in the period already.
    """
    check_slice_days(days)
    return (df.withColumn("batch_start", slice_start(day(date_col), start, days))
              .withColumn("batch_end", slice_end("batch_start", end, days)))

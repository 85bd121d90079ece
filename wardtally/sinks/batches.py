"""Slice-partitioned loads of a period, with restart after a stop.

A period is cut into fixed-length date slices (``functions.periods``) and
the report is written partitioned by slice, a few groups of slices at a
time, instead of one query per slice.  Committed slices get a marker file and
``_LOADING`` names the snapshot in the making, so that a restarted load knows
what its own earlier run wrote; markers of other loads count for nothing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import date_lit
from ..functions.periods import assign_date_batch, check_slice_days
from . import targets

SLICE_MARKERS = "_slices_done"
LOADING_FILE = "_LOADING"


def _marker_dir(target: str, live: str) -> str:
    return f"{target}/{SLICE_MARKERS}/{live.rsplit('/', 1)[-1]}"


def completed_slices(spark: SparkSession, target: str) -> list[_dt.date]:
    """Slices of the live snapshot whose write finished (one marker file each)."""
    live = targets.live_snapshot(spark, target)
    return [] if live is None else _marked(spark, target, live)


def _marked(spark: SparkSession, target: str, live: str) -> list[_dt.date]:
    fs, p = targets._fs(spark, _marker_dir(target, live))
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.endswith(".done"):
            out.append(_dt.date.fromisoformat(name[:-5]))
    return sorted(out)


def _mark(spark: SparkSession, target: str, live: str, slices: list[_dt.date]) -> None:
    base = _marker_dir(target, live)
    for s in slices:
        targets.write_text(spark, f"{base}/{s.isoformat()}.done", s.isoformat())


def _slice_folders(spark: SparkSession, live: str) -> list[_dt.date]:
    """Slice values of the partition folders of a snapshot (metadata only)."""
    fs, p = targets._fs(spark, live)
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_start="):
            value = name.split("=", 1)[1]
            if value != "__HIVE_DEFAULT_PARTITION__":
                out.append(_dt.date.fromisoformat(value))
    return out


def slice_counts(df: DataFrame) -> DataFrame:
    return (df.groupBy("batch_start", "batch_end").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("batch_start").asc_nulls_last()))


def _slice_starts(low: _dt.date, high: _dt.date, days: int) -> list[_dt.date]:
    return [low + _dt.timedelta(days=n) for n in range(0, (high - low).days + 1, days)]


def _unfinished(spark: SparkSession, target: str, load: str) -> str | None:
    """Snapshot of a load of the same period and slices that has begun but not ended."""
    lines = targets.read_lines(spark, f"{target}/{LOADING_FILE}")
    return lines[0] if lines[1:] == [load] else None


def load_by_slice(report: DataFrame | Callable[[_dt.date, _dt.date], DataFrame], date_col: str, start: _dt.date,
                  end: _dt.date, days: int, target: str, resume: bool = False, pending: bool = False,
                  commits: int = 3) -> DataFrame:
    """Write a report partitioned by the ``days``-long slice of ``date_col``; return rows per slice.

    ``report`` holds the rows of the period, or builds those of any part of
    it, so that each commit computes only its own slices.  Rows are expected
    inside [start, end], or with a NULL date when ``pending`` (those are taken
    from the part that begins at ``start``, and land in one partition with
    NULL slice bounds).  Slices are committed in ``commits`` groups to a new
    snapshot, which readers see once all are written.  ``resume`` goes on with a stopped load of the same
    period and slice length: it keeps the slices that load committed and
    builds and writes all others whole.  Where no load was stopped, it loads afresh.
    """
    check_slice_days(days)
    build = report if callable(report) else lambda low, high: report
    spark = SparkSession.active()
    load = f"{start} {end} {days}"
    name = _unfinished(spark, target, load) if resume else None
    if name is None:
        name, _ = targets._new_snapshot(target)
        targets.write_text(spark, f"{target}/{LOADING_FILE}", f"{name}\n{load}")
    path = f"{target}/{name}"
    done = _marked(spark, target, path)
    step = -(-((end - start).days // days + 1) // commits) * days
    for first in range(0, (end - start).days + 1, step):
        low = start + _dt.timedelta(days=first)
        high = min(end, low + _dt.timedelta(days=step - 1))
        if not pending:
            open_slices = [d for d in _slice_starts(low, high, days) if d not in done]
            if not open_slices:
                continue
            low, high = open_slices[0], min(end, open_slices[-1] + _dt.timedelta(days=days - 1))
        labelled = assign_date_batch(build(low, high), date_col, start, end, days)
        if pending:
            labelled = labelled.withColumn(
                "batch_end", F.when(F.col(date_col).isNotNull(), F.col("batch_end")))
        group = F.col("batch_start").between(date_lit(low), date_lit(high))
        if low == start:
            undated = labelled.filter(F.col("batch_start").isNull())
            group = group | F.col("batch_start").isNull()
        kept = F.coalesce(F.col("batch_start").isin([date_lit(d) for d in done]), F.lit(False)) if done else F.lit(False)
        (targets.rebalanced(labelled.filter(group & ~kept), ["batch_start"]).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_start").parquet(path))
        # The job committed, so every slice folder now in the snapshot is whole.
        _mark(spark, target, path, _slice_folders(spark, path))
    if not _slice_folders(spark, path):
        undated.write.mode("overwrite").parquet(path)
    targets.write_text(spark, f"{target}/{targets.LIVE_FILE}", name)
    targets.write_text(spark, f"{target}/{LOADING_FILE}", "")
    return slice_counts(targets.read_target(spark, target))

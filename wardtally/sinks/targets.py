"""Report targets as snapshot folders with an atomic pointer.

A target folder holds one or more snapshots (``snap-*`` Parquet datasets)
and a small ``_LIVE`` file naming the one readers see and, in order, what
changed since: folders of appended rows, and replaced partitions with the
folders that hold their rows now.  Every load writes new files first and only
then rewrites ``_LIVE``; a failed job therefore leaves the previous rows in
place, never a half-changed target.  Earlier snapshots are kept for rollback
and audit; pruning them is left to the operator's retention policy.

All file-system calls go through Hadoop's ``FileSystem`` so the same code
runs on local disk, HDFS or an object store.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LIVE_FILE = "_LIVE"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return line.strip() if line else None
    finally:
        stream.close()


def read_lines(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    stream = fs.open(p)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").splitlines()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file: a temporary sibling first, then a rename over the target."""
    fs, p = _fs(spark, path)
    tmp = spark._jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p):
        # FileContext renames with OVERWRITE atomically where the store allows.
        fc = spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(p.toUri(), spark._jsc.hadoopConfiguration())
        opts = spark._jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        arr = spark.sparkContext._gateway.new_array(spark._jvm.org.apache.hadoop.fs.Options.Rename, 1)
        arr[0] = opts
        fc.rename(tmp, p, arr)
    else:
        fs.rename(tmp, p)


def live_snapshot(spark: SparkSession, target: str) -> str | None:
    """Path of the snapshot readers see, or None for a missing target."""
    name = _read_text(spark, f"{target}/{LIVE_FILE}")
    return f"{target}/{name}" if name else None


def _new_snapshot(target: str) -> tuple[str, str]:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    name = f"snap-{stamp}-{uuid.uuid4().hex[:12]}"
    return name, f"{target}/{name}"


class Change(NamedTuple):
    """A load after the live snapshot; its rows lie in ``folder``, if it has any.

    It hides earlier rows whose ``column`` has the text ``value`` (a replaced
    partition), or that share the values of ``keys`` with one of its own rows.
    """
    folder: str
    column: str = ""
    value: str = ""
    keys: str = ""


def _changes(spark: SparkSession, target: str) -> list[Change]:
    """Changes since the live snapshot, oldest first."""
    return [Change(*line.split("\t")) for line in read_lines(spark, f"{target}/{LIVE_FILE}")[1:]]


def _write_change(df: DataFrame, target: str, column: str = "", value: str = "", keys: Sequence[str] = ()) -> None:
    """Store ``df`` in a folder of its own, then name it in ``_LIVE``; without rows or a partition nothing changes."""
    spark = df.sparkSession
    folder = f"part-{uuid.uuid4().hex}"
    df.write.parquet(f"{target}/{folder}")
    if spark.read.schema(df.schema).parquet(f"{target}/{folder}").isEmpty():
        if not column:
            return
        folder = ""
    # A partition that is replaced again hides its earlier rows wherever they are.
    kept = [c for c in _changes(spark, target) if not column or (c.column, c.value) != (column, value)]
    lines = [live_snapshot(spark, target).rsplit("/", 1)[-1],
             *("\t".join(c) for c in [*kept, Change(folder, column, value, ",".join(keys))])]
    write_text(spark, f"{target}/{LIVE_FILE}", "\n".join(lines))


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """Rows of the live snapshot with all later changes applied."""
    live = live_snapshot(spark, target)
    if live is None:
        raise FileNotFoundError(f"no report target at {target}")
    rows = spark.read.parquet(live)
    # Appends that follow each other are read in one scan.
    for hides, changes in groupby(_changes(spark, target), key=lambda c: (c.column or c.keys) and c):
        folders = [f"{target}/{c.folder}" for c in changes if c.folder]
        new = spark.read.parquet(*folders) if folders else None
        if hides and hides.column:
            rows = rows.filter(~F.col(hides.column).cast("string").eqNullSafe(hides.value))
        elif hides:
            keys = hides.keys.split(",")
            rows = rows.join(new.select(*keys).distinct(), keys, "left_anti")
        rows = rows.unionByName(new) if new is not None else rows
    return rows


def target_row_count(spark: SparkSession, target: str) -> int:
    """Data rows of a target (a header is not a row); 0 when it is missing."""
    if live_snapshot(spark, target) is None:
        return 0
    return read_target(spark, target).count()


def rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    Without it every task writes a file for every partition it holds (tasks
    x partitions small files).  The rebalance hint shuffles by the partition
    columns and lets adaptive execution split large partitions over several
    writers and merge small ones.
    """
    return df.hint("rebalance", *partition_by)


def load_overwrite(df: DataFrame, target: str, partition_by: Sequence[str] = (),
                   max_records_per_file: int | None = None) -> str:
    """Replace the target's rows with ``df``: write a new snapshot, then repoint.

    The column names and types of ``df`` become the target's header.  If the
    write fails, ``_LIVE`` still names the previous snapshot.  Returns the
    new snapshot path.
    """
    spark = df.sparkSession
    name, path = _new_snapshot(target)
    if partition_by:
        df = rebalanced(df, partition_by)
    writer = df.write.mode("errorifexists")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    write_text(spark, f"{target}/{LIVE_FILE}", name)
    return path


def load_append(df: DataFrame, target: str) -> None:
    """Add ``df``'s rows after the target's rows; create the target on the first append.

    Existing files are never rewritten, however the target is partitioned: the
    new rows get a folder of their own.  An empty ``df`` adds no rows, and a
    new target created from it is still readable with ``df``'s columns.
    """
    spark = df.sparkSession
    live = live_snapshot(spark, target)
    if live is None:
        load_overwrite(df, target)
        return
    existing = spark.read.parquet(live).schema
    if {f.name: f.dataType for f in existing.fields} != {f.name: f.dataType for f in df.schema.fields}:
        raise ValueError(f"append to {target}: {df.schema.simpleString()} differs from {existing.simpleString()}")
    _write_change(df, target)


def clear_columns(spark: SparkSession, target: str, first: int = 1, last: int = 26) -> str:
    """Blank the columns at 1-based positions first..last in every row, keeping names and types.

    Positions past the last column are ignored.  The result is written as a
    new snapshot and swapped in, so readers never see a half-cleared target.
    """
    if first < 1 or last < first:
        raise ValueError(f"column span {first}..{last} is empty")
    current = read_target(spark, target)
    fields = current.schema.fields
    cols = [F.lit(None).cast(f.dataType).alias(f.name) if first <= i + 1 <= last else F.col(f.name)
            for i, f in enumerate(fields)]
    return load_overwrite(current.select(*cols), target)


def load_chunked(df: DataFrame, target: str, rows_per_chunk: int = 1000, together: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` with at most ``rows_per_chunk`` rows per file (no limit when <= 0).

    Rows with the same ``together`` columns stay close to each other, so alike
    rows are shuffled and stored in less space.
    Returns one row per data file written with its row count, computed from
    the files themselves.
    """
    spark = df.sparkSession
    limit = rows_per_chunk if rows_per_chunk and rows_per_chunk > 0 else None
    # The rebalance leaves no empty partition, which would be written as an empty file.
    path = load_overwrite(rebalanced(df, together), target, max_records_per_file=limit)
    files = spark.read.parquet(path).select(F.input_file_name().alias("file"))
    return files.groupBy("file").agg(F.count(F.lit(1)).alias("rows")).select("rows")


def replace_partition(df: DataFrame, target: str, column: str, value: str) -> None:
    """Make ``df`` the rows of the partition ``column`` = ``value``; without rows, the partition ends empty.

    A stop before the new rows are complete leaves the old ones; other
    partitions are neither read nor written.
    """
    spark = df.sparkSession
    if live_snapshot(spark, target) is None:
        load_overwrite(df, target, partition_by=[column])
        return
    _write_change(df.filter(F.col(column).cast("string").eqNullSafe(value)), target, column, value)


def load_upsert(df: DataFrame, target: str, keys: Sequence[str]) -> None:
    """Put ``df``'s rows in the place of the target's rows with the same ``keys``, and add those with new ones.

    Other rows stay in their files.  Keys must not be NULL.  The same load
    twice leaves the same rows.
    """
    if live_snapshot(df.sparkSession, target) is None:
        load_overwrite(df, target)
    else:
        _write_change(df, target, keys=keys)


def merge_changes(spark: SparkSession, target: str) -> None:
    """Write the target's present rows as one snapshot, so that readers need no longer apply its changes."""
    if _changes(spark, target):
        load_overwrite(read_target(spark, target), target)

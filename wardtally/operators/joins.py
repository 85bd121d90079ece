"""Joins: bounded broadcasts, same-day matches, validity intervals, look-ups."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import ColumnOrName, col, date_lit, day

# Largest code list (rows) that is broadcast to every task.  Code lists stay
# a few thousand rows at any data size; beyond this bound the join falls back
# to a shuffle join chosen by the planner.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, rows: int | None,
                      limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when the side's measured row count is under ``limit``."""
    if rows is not None and rows <= limit:
        return F.broadcast(df)
    return df


def same_day_counts(right: DataFrame, key: str, ts: str, day_name: str = "match_day",
                    count_name: str = "matches") -> DataFrame:
    """Pre-aggregate the right side of a same-day join to one row per key and day.

    Shuffling (key, day, count) instead of every right row keeps the join
    side small; the count restores the multiplicity afterwards.
    """
    return (right.select(F.col(key), day(ts).alias(day_name))
                 .groupBy(key, day_name).agg(F.count(F.lit(1)).alias(count_name)))


def join_same_day(left: DataFrame, right_counts: DataFrame, key: str, left_ts: ColumnOrName,
                  day_name: str = "match_day", count_name: str = "matches",
                  matched_name: str = "same_day", single_match: bool = False,
                  row_id: str | None = None) -> DataFrame:
    """Repeat each left row once per right row on the same key and calendar day.

    ``right_counts`` comes from :func:`same_day_counts`.  A left row without
    a match is kept once; ``matched_name`` tells the two cases apart.  Rows
    with a NULL key never match.  With ``single_match`` a matched row is kept
    once however many right rows match.  Name the left side's ``row_id`` where
    many rows have no key, to spread them over the tasks.
    """
    dated = left.withColumn(day_name, day(left_ts))
    joined = (dated.join(right_counts, on=[key, day_name], how="left") if row_id is None
              else left_join_skip_nulls(dated, right_counts, key, row_id, also=(day_name,)))
    if single_match:
        return (joined.withColumn(matched_name, F.col(count_name).isNotNull())
                      .drop(count_name, day_name))
    repeat = F.explode(F.array_repeat(F.lit(True), F.coalesce(F.col(count_name), F.lit(1)).cast("int")))
    return (joined.withColumn("_repeat", repeat)
                  .withColumn(matched_name, F.col(count_name).isNotNull())
                  .drop("_repeat", count_name, day_name))


def _stretch(d: Column) -> Column:
    """Number of the 31-day stretch that a day lies in."""
    return F.floor(F.unix_date(d) / 31)


def join_valid_interval(fact: DataFrame, dim: DataFrame, keys: Sequence[tuple[str, str]],
                        at: ColumnOrName, start: str, end: str,
                        open_end: _dt.date | None = None,
                        dim_columns: Sequence[str] = (), last_day: _dt.date | None = None) -> DataFrame:
    """Left join rows of ``dim`` valid on day ``at``: start <= at <= end, ends included.

    A NULL ``end`` means open, up to ``open_end`` if one is given.  Every
    matching ``dim`` row gives a copy of the fact row; none gives one row with
    NULL ``dim_columns``.  Keys compare exactly; NULL keys never match.

    Name the ``last_day`` that occurs in ``at`` where ``dim`` is too large to
    broadcast: both sides then also meet by stretch of time, so a key that
    holds a large part of all rows is spread over many tasks.
    """
    pairs = [(fk, dk) for fk, dk in keys]
    if last_day is not None:
        fact = fact.withColumn("_stretch", _stretch(col(at)))
        to = F.least(F.coalesce(F.col(end), date_lit(open_end or last_day)), date_lit(last_day))
        dim = dim.filter(F.col(start) <= to).withColumn("_stretch", F.explode(F.sequence(_stretch(F.col(start)), _stretch(to))))
        pairs.append(("_stretch", "_stretch"))
    renamed = dim.select(*[F.col(dk).alias(f"_k{i}") for i, (_, dk) in enumerate(pairs)],
                         F.col(start).alias("_valid_from"), F.col(end).alias("_valid_to"),
                         *[F.col(c) for c in dim_columns])
    valid_to = F.col("_valid_to")
    if open_end is not None:
        valid_to = F.coalesce(valid_to, date_lit(open_end))
    at_col = col(at)
    cond = None
    for i, (fk, _) in enumerate(pairs):
        c = fact[fk] == F.col(f"_k{i}")
        cond = c if cond is None else cond & c
    within = (at_col >= F.col("_valid_from")) & (valid_to.isNull() | (at_col <= valid_to))
    cond = cond & within
    joined = fact.join(renamed, on=cond, how="left")
    return joined.drop(*[f"_k{i}" for i in range(len(pairs))], "_valid_from", "_valid_to", "_stretch")


def join_semi(df: DataFrame, other: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keep rows with a match in ``other``; never repeats a row."""
    return df.join(other, on=key, how="left_semi")


def join_anti(df: DataFrame, other: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keep rows without a match in ``other``."""
    return df.join(other, on=key, how="left_anti")


def lookup_unique(dim: DataFrame, key: str) -> DataFrame:
    """One row per key of ``dim`` for a look-up that must find at most one row.

    A key held by several rows fails the job (through ``raise_error`` inside
    the tasks) as soon as one of its values is read, instead of picking a row
    or multiplying the rows of the side that looks it up.
    """
    values = [c for c in dim.columns if c != key]
    counted = dim.groupBy(key).agg(F.count(F.lit(1)).alias("_n"),
                                   *[F.first(c).alias(c) for c in values])
    guard = F.raise_error(F.concat(F.lit(f"look-up on {key} found several rows for "),
                                   F.col(key).cast("string")))
    return counted.select(key, *[F.when(F.col("_n") > 1, guard).otherwise(F.col(c)).alias(c)
                                 for c in values])


def ids_named(catalog: DataFrame, kind: str, id_name: str, name_name: str,
              extra: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Id-to-name look-up of one catalog kind, one row per id."""
    cols = [F.col("id").alias(id_name), F.col("name").alias(name_name)]
    cols += [F.col(src).alias(dst) for src, dst in extra]
    return catalog.filter(F.col("kind") == kind).select(*cols).dropDuplicates([id_name])


def left_join_skip_nulls(left: DataFrame, right: DataFrame, key: str, row_id: str = "line_id",
                         also: Sequence[str] = ()) -> DataFrame:
    """Left join on ``key`` (and ``also``) in one pass, with the rows that lack the key spread over all tasks.

    NULL keys never match, but a shuffle join would send all of them to one
    partition (unbilled lines, retail bills).  A second join column is 0
    wherever the key is set and ``row_id`` where it is not, so it changes no
    match and deals those rows out evenly.
    """
    zero = F.pmod(F.col(key), F.lit(1))
    spread = left.withColumn("_spread", F.coalesce(zero, F.col(row_id)).cast("bigint"))
    keyed = right.withColumn("_spread", zero.cast("bigint"))
    return spread.join(keyed, on=[key, *also, "_spread"], how="left").drop("_spread")


def join_within_groups(rows: DataFrame, source: DataFrame, group: str, key: str, *facts: DataFrame) -> DataFrame:
    """Left join ``facts`` on ``key`` to ``rows`` that are split over the tasks by ``group``, where they lie.

    Wide rows are not moved again for each look-up: only the pairs of
    ``group`` and ``key`` in ``source``, which must hold all those of
    ``rows``, go to the facts, and what they find comes back by ``group``.
    NULL keys match nothing.
    """
    found = source.select(group, key).filter(F.col(group).isNotNull() & F.col(key).isNotNull()).distinct()
    for fact in facts:
        found = found.join(fact, key, "left")
    # Without this, the planner may move the rows to the facts instead.
    return rows.join(found.repartition(group), [group, key], "left")

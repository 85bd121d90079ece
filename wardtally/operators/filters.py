"""Row filters with the NULL behaviour the reports depend on."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import ColumnOrName, col, date_lit, day


def filter_valid(df: DataFrame, **equals) -> DataFrame:
    """Keep rows whose columns equal the given values (NULL never equals)."""
    cond = F.lit(True)
    for name, value in equals.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.filter(cond)


def exclude_code_keep_null(df: DataFrame, c: ColumnOrName, code) -> DataFrame:
    """Drop rows whose code equals ``code``; NULL codes are kept."""
    return df.filter(~col(c).eqNullSafe(F.lit(code)))


def exclude_containing(df: DataFrame, c: ColumnOrName, text: str) -> DataFrame:
    """Drop rows whose text contains ``text`` (case-sensitive); NULL text drops too."""
    return df.filter(~col(c).contains(text))


def exclude_like(df: DataFrame, c: ColumnOrName, pattern: str) -> DataFrame:
    """Drop rows matching a case-sensitive SQL LIKE pattern; NULL text drops too."""
    return df.filter(~col(c).like(pattern))


def exclude_ilike(df: DataFrame, c: ColumnOrName, pattern: str) -> DataFrame:
    """Drop rows matching a case-insensitive LIKE pattern; NULL text drops too."""
    return df.filter(~col(c).ilike(pattern))


def contains_ignore_case(c: ColumnOrName, text: str):
    return F.lower(col(c)).contains(text.lower())


def equals_ignore_case(c: ColumnOrName, text: str):
    return F.lower(col(c)) == F.lit(text.lower())


def require_non_blank(df: DataFrame, c: ColumnOrName) -> DataFrame:
    """Keep rows whose text is non-NULL and not empty after trimming spaces."""
    return df.filter(F.trim(col(c)) != "")


def filter_period_or_pending(df: DataFrame, c: ColumnOrName, start: _dt.date,
                             end: _dt.date) -> DataFrame:
    """Keep rows dated in [start, end] or not dated at all (still pending)."""
    d = day(c)
    return df.filter(d.between(date_lit(start), date_lit(end)) | d.isNull())

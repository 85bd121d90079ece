"""Column expressions: calendar days, placeholders, code labels and text."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import labels as L

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_lit(d: _dt.date) -> Column:
    """A date literal; ISO text keeps year 1 intact (0001-01-01)."""
    return F.lit(d.isoformat()).cast("date")


def timestamp_lit(t: _dt.datetime) -> Column:
    """A timestamp-without-zone literal from ISO text."""
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def day(c: ColumnOrName) -> Column:
    """Calendar date of a timestamp without zone, dropping the time of day."""
    return F.to_date(col(c))


def null_if_days(c: ColumnOrName, days: Iterable[_dt.date]) -> Column:
    """The date, or NULL when it is NULL or one of the placeholder ``days``."""
    d = col(c)
    return F.when(~d.isin([date_lit(x) for x in days]), d)


def not_yet_day(c: ColumnOrName) -> Column:
    """True when the day is the ``0001-01-01`` placeholder (NULL stays NULL)."""
    return col(c) == date_lit(L.NOT_YET_DAY)


def decode(c: ColumnOrName, mapping: Mapping, default=None) -> Column:
    """Map codes to labels with an ordered CASE; unmatched codes get ``default``.

    A key may be a single code or a tuple of codes.
    """
    c = col(c)
    expr = None
    for codes, label in mapping.items():
        cond = c.isin(list(codes)) if isinstance(codes, tuple) else (c == codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def ledger_discharge_date(approved_at: ColumnOrName, discharged_at: ColumnOrName,
                          cost_updated_at: ColumnOrName, is_paid: ColumnOrName) -> Column:
    """Effective discharge day of a visit under the ledger rules.

    Paid visits take the approval day, else (approval not yet) the discharge
    day, else (both not yet) the last cost update day.  Unpaid visits have
    none.  A NULL paid flag gives the raw approval day.  An ordered CASE, not
    a COALESCE: a NULL time is not a placeholder and yields NULL.
    """
    approved, out, updated = day(approved_at), day(discharged_at), day(cost_updated_at)
    paid = col(is_paid)
    chosen = (F.when(paid == 1,
                     F.when(not_yet_day(approved) & not_yet_day(out), updated)
                     .when(not_yet_day(approved), out)
                     .otherwise(approved))
              .when(paid.isNull(), approved))
    return null_if_days(chosen, [L.NOT_YET_DAY])


def join_text(sep: str, parts: Iterable[ColumnOrName], keep_empty: bool = False) -> Column:
    """Join text parts with ``sep``.

    Skips NULL parts (``''`` if all are NULL), or with ``keep_empty`` keeps
    an empty slot for each NULL part.
    """
    cols = [col(p) for p in parts]
    if keep_empty:
        cols = [F.coalesce(c, F.lit("")) for c in cols]
    return F.concat_ws(sep, *cols)


def concat_strict(*parts: ColumnOrName) -> Column:
    """Concatenate, NULL if any part is NULL."""
    return F.concat(*[col(p) for p in parts])


def concat_lenient(*parts: ColumnOrName) -> Column:
    """Concatenate as text, skipping NULL parts (never NULL itself); numbers render as text."""
    return F.concat_ws("", *[col(p).cast("string") for p in parts])


def code_text(code: ColumnOrName, text: ColumnOrName) -> Column:
    """``code-description`` text, NULL if either part is NULL."""
    return concat_strict(code, F.lit("-"), text)


def plain_number(c: ColumnOrName) -> Column:
    """A decimal as text without trailing zeros or point: 2.00 -> '2', 0.50 -> '0.5'."""
    text = col(c).cast("string")
    trimmed = F.when(F.instr(text, ".") > 0,
                     F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", ""))
    return F.coalesce(trimmed, text)


def to_double(c: ColumnOrName) -> Column:
    return col(c).cast("double")


def sha256_text(c: ColumnOrName) -> Column:
    """Lower-case hex SHA-256 of the value's UTF-8 text."""
    return F.sha2(col(c).cast("string"), 256)


def result_link(patient_id: ColumnOrName, base_url: str = L.RESULT_LINK_BASE, encoder=sha256_text) -> Column:
    """Results page link: base URL plus the encoded patient id (SHA-256 hex unless another encoder is given)."""
    return F.concat(F.lit(base_url), encoder(col(patient_id)))


def first_of_month(c: ColumnOrName) -> Column:
    return F.trunc(col(c), "month")

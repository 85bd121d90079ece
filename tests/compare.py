"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections import Counter


def canonical(value, digits: int = 4):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits) + 0.0
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits) + 0.0
    if isinstance(value, _dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, _dt.date):
        return value.isoformat()
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(value)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(canonical(v) for v in r) for r in df.collect()]


def duck_rows(rel) -> list[tuple]:
    return [tuple(canonical(v) for v in r) for r in rel.fetchall()]


def diff_multisets(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    a, b = Counter(left), Counter(right)
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    if not only_a and not only_b:
        return ""
    return (f"{len(only_a)} rows only in Spark, {len(only_b)} only in SQL\n"
            f"spark: {only_a[:limit]}\nsql:   {only_b[:limit]}")


def assert_same_rows(spark_df, duck_rel, ordered: bool = False):
    cols_spark = list(spark_df.columns)
    cols_sql = [c[0] for c in duck_rel.description]
    assert cols_spark == cols_sql, f"columns differ:\n{cols_spark}\n{cols_sql}"
    a, b = spark_rows(spark_df), duck_rows(duck_rel)
    if ordered:
        assert a == b, "order or rows differ"
    problem = diff_multisets(a, b)
    assert not problem, problem
    return len(a)

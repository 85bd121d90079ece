import datetime as dt

import pytest

from wardtally.plans import ledger, ledger_sql

from .compare import assert_same_rows

MARCH = (dt.date(2025, 3, 1), dt.date(2025, 3, 31))


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_service_lines_match_sql(request, which):
    t = request.getfixturevalue(which)
    con = request.getfixturevalue("duck" if which == "tables" else "odd_duck")
    n = assert_same_rows(ledger.service_revenue_lines(t), con.sql(ledger_sql.SERVICE_REVENUE_LINES_FULL_SQL))
    assert n > 0


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_medicine_lines_match_sql(request, which):
    t = request.getfixturevalue(which)
    con = request.getfixturevalue("duck" if which == "tables" else "odd_duck")
    n = assert_same_rows(ledger.medicine_revenue_lines(t), con.sql(ledger_sql.MEDICINE_REVENUE_LINES_FULL_SQL))
    assert n > 0


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_ledger_matches_sql(request, which):
    t = request.getfixturevalue(which)
    con = request.getfixturevalue("duck" if which == "tables" else "odd_duck")
    sql = ledger_sql.render(ledger_sql.REVENUE_LEDGER_SQL, start=MARCH[0], end=MARCH[1])
    n = assert_same_rows(ledger.revenue_ledger(t, *MARCH), con.sql(sql))
    assert n > 0
    assert ledger.revenue_ledger(t, *MARCH).columns == list(ledger.LEDGER_COLUMNS)


def test_ledger_does_not_depend_on_slicing(tables):
    whole = ledger.revenue_ledger(tables, *MARCH)
    parts = None
    for a, b in [(dt.date(2025, 3, 1), dt.date(2025, 3, 9)), (dt.date(2025, 3, 10), dt.date(2025, 3, 31))]:
        part = ledger.revenue_ledger(tables, a, b)
        parts = part if parts is None else parts.unionByName(part)
    assert whole.exceptAll(parts).count() == 0
    assert parts.exceptAll(whole).count() == 0


def test_ledger_does_not_depend_on_partitioning(spark, tables):
    def rows():
        return sorted(map(tuple, ledger.revenue_ledger(tables, *MARCH).collect()), key=repr)

    base = rows()
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        assert rows() == base
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        assert rows() == base
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)

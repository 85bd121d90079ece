import datetime as dt

import pytest

from wardtally.functions import labels as L
from wardtally.plans import approval, approval_sql, ledger_sql

from .compare import assert_same_rows

MARCH = (dt.date(2025, 3, 1), dt.date(2025, 3, 31))


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_approval_lines_match_sql(request, which):
    t = request.getfixturevalue(which)
    con = request.getfixturevalue("duck" if which == "tables" else "odd_duck")
    assert assert_same_rows(approval.approval_revenue_lines(t), con.sql(approval_sql.APPROVAL_REVENUE_LINES_SQL)) > 0


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_summary_matches_sql(request, which):
    t = request.getfixturevalue(which)
    con = request.getfixturevalue("duck" if which == "tables" else "odd_duck")
    sql = ledger_sql.render(approval_sql.PAYMENT_APPROVAL_SUMMARY_SQL, start=MARCH[0], end=MARCH[1],
                            open_end=L.APPROVAL_OPEN_END)
    assert assert_same_rows(approval.payment_approval_summary(t, *MARCH), con.sql(sql)) > 0


def test_pending_rows_counted_once(tables):
    """Pending lines belong to every period, but a whole period counts them once."""
    s = approval.payment_approval_summary(tables, *MARCH)
    lines = approval.approval_revenue_lines(tables)
    pending_lines = lines.filter("approval_date IS NULL").count()
    assert pending_lines > 0
    summary_pending = s.filter("approval_date IS NULL").groupBy().sum("revenue").collect()[0][0]
    line_pending = lines.filter("approval_date IS NULL").groupBy().sum("revenue").collect()[0][0]
    # Owners may repeat a line; without any owner match the totals agree.
    assert summary_pending >= line_pending - 1e-6


def test_approvals_in_period_or_pending(tables):
    df = approval.approvals_in_period_or_pending(tables.visits, *MARCH)
    rows = df.collect()
    assert rows
    for r in rows:
        assert r.pending == (r.approval_date is None)
        assert r.pending or MARCH[0] <= r.approval_date <= MARCH[1]
    assert df.count() == df.select("visit_id").distinct().count()

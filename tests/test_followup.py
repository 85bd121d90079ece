import datetime as dt

import pytest

from wardtally.plans import followup, followup_sql, ledger_sql

from .compare import assert_same_rows

MARCH = (dt.date(2025, 3, 1), dt.date(2025, 3, 31))


def _sql(text):
    return ledger_sql.render(text, start=MARCH[0], end=MARCH[1])


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_booked_matches_sql(request, which):
    t = request.getfixturevalue(which)
    con = request.getfixturevalue("duck" if which == "tables" else "odd_duck")
    assert assert_same_rows(followup.followup_booked(t, *MARCH), con.sql(_sql(followup_sql.FOLLOWUP_BOOKED_SQL))) > 0


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_unbooked_matches_sql(request, which):
    t = request.getfixturevalue(which)
    con = request.getfixturevalue("duck" if which == "tables" else "odd_duck")
    assert assert_same_rows(followup.followup_unbooked(t, *MARCH),
                            con.sql(_sql(followup_sql.FOLLOWUP_UNBOOKED_SQL))) > 0


def test_list_sorted(tables, duck):
    df = followup.followup_list(tables, *MARCH)
    assert_same_rows(df, duck.sql(_sql(followup_sql.FOLLOWUP_LIST_SQL)))
    keys = [(r.visit_date, r.visit_id) for r in df.select("visit_date", "visit_id").collect()]
    assert keys == sorted(keys, key=lambda k: (k[0] is None, k[0] or dt.date.min, k[1] is None, k[1] or 0))

"""The ledger as loaded on each day, against a ledger of sources cut by hand."""

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from wardtally.plans import history, ledger
from wardtally.sinks import targets

MONTH, LAST = dt.date(2025, 3, 1), dt.date(2025, 4, 20)
LOADS = [dt.date(2025, 3, 5), dt.date(2025, 3, 31), LAST]


def _rows(df, columns):
    return Counter(tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in df.select(*columns).collect())


def _by_then(t, load):
    """The sources as they stood at the end of ``load``."""
    def seen(*columns):
        return (F.to_date(F.greatest(*columns)) if len(columns) > 1 else F.to_date(columns[0])) <= F.lit(load)

    last = F.row_number().over(Window.partitionBy("visit_id").orderBy(F.desc("changed_at"), F.desc("change_id")))
    states = (t["visit_states"].filter(seen("changed_at")).withColumn("n", last).filter("n = 1")
              .select("visit_id", *history.STATE_COLUMNS))
    return t.replace(
        visits=t.visits.drop(*history.STATE_COLUMNS).join(states, "visit_id").select(*t.visits.columns),
        services=t.services.join(t["service_arrivals"].filter(seen("arrived_at")), "line_id", "left_semi"),
        medicine_bills=t.medicine_bills.filter(seen("billed_at", "cashiered_at")))


@pytest.fixture(scope="module")
def versions(tables):
    return history.ledger_versions(tables, MONTH, LAST).checkpoint()


@pytest.fixture
def stored(versions, monkeypatch):
    monkeypatch.setattr(history, "ledger_versions", lambda *_: versions)


def test_loads_equal_ledgers_of_cut_sources(tables, stored):
    loads = history.ledger_line_history(tables, MONTH, LAST).checkpoint()
    assert loads.columns == ["load_date", "source", "line_id", *ledger.LEDGER_COLUMNS]
    sizes = []
    for load in LOADS:
        cut = ledger.revenue_ledger(_by_then(tables, load), MONTH, min(load, dt.date(2025, 3, 31)))
        expected = _rows(cut, ledger.LEDGER_COLUMNS)
        assert _rows(loads.filter(F.col("load_date") == F.lit(load)), ledger.LEDGER_COLUMNS) == expected
        sizes.append(sum(expected.values()))
    assert 0 < sizes[0] < sizes[1] < sizes[2]


def test_changes_between_two_loads(tables, stored):
    loads = {}
    for r in history.ledger_line_history(tables, MONTH, LAST).collect():
        loads.setdefault(r.load_date, {}).setdefault((r.source, r.line_id), r)
    old, new = loads[LOADS[1]], loads[LAST]
    expected = {}
    for key, r in new.items():
        before = tuple(old[key][c] for c in history.CHANGING_COLUMNS) if key in old else (None,) * 3
        after = tuple(r[c] for c in history.CHANGING_COLUMNS)
        if key not in old or before != after:
            expected[key] = ("added" if key not in old else "changed", min(d for d, rows in loads.items() if key in rows),
                             r.visit_id, r.admission_date, *[v for pair in zip(before, after) for v in pair])
    got = history.ledger_month_changes(tables, MONTH, LOADS[1], LAST).drop("revenue").collect()
    assert {(r.source, r.line_id): tuple(r)[2:] for r in got} == expected
    assert {r.change for r in got} == {"added", "changed"} and len(got) == len(expected)


def test_refresh_in_one_step_or_several(spark, tables, stored):
    first, middle, last = LOADS
    loads = history.ledger_line_history(tables, MONTH, LAST)
    expected = _rows(loads.filter(F.col("load_date") == F.lit(last)), history.LOADED_COLUMNS)
    target = tempfile.mkdtemp(prefix="ledger-")
    targets.load_overwrite(history.ledger_load(tables, MONTH, first), target)
    assert _rows(targets.read_target(spark, target), history.LOADED_COLUMNS) == _rows(
        loads.filter(F.col("load_date") == F.lit(first)), history.LOADED_COLUMNS)
    history.ledger_nightly_refresh(tables, MONTH, first, middle, target)
    for _ in range(2):
        assert _rows(history.ledger_nightly_refresh(tables, MONTH, middle, last, target), history.LOADED_COLUMNS) == expected
    # A failing refresh leaves the target as it was.
    broken = tables.replace(services=tables.services.withColumn("total", F.raise_error(F.lit("lost")).cast("decimal(18,2)")))
    with pytest.raises(Exception, match="lost"):
        history.ledger_nightly_refresh(broken, MONTH, first, last, target)
    assert _rows(targets.read_target(spark, target), history.LOADED_COLUMNS) == expected
    targets.merge_changes(spark, target)
    assert _rows(targets.read_target(spark, target), history.LOADED_COLUMNS) == expected
    target = tempfile.mkdtemp(prefix="ledger-")
    targets.load_overwrite(history.ledger_load(tables, MONTH, first), target)
    assert _rows(history.ledger_nightly_refresh(tables, MONTH, first, last, target), history.LOADED_COLUMNS) == expected

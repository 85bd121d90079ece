"""Plan checks: the reports stay inside the JVM, never pair rows, and push the period to the scan."""

import datetime as dt
import re

import pytest

from wardtally.operators import joins
from wardtally.plans import approval, followup, ledger
from wardtally.sources import load_tables

MARCH = (dt.date(2025, 3, 1), dt.date(2025, 3, 31))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(tables):
    return {
        "ledger": _plan(ledger.revenue_ledger(tables, *MARCH)),
        "approval": _plan(approval.payment_approval_summary(tables, *MARCH)),
        "followup": _plan(followup.followup_list(tables, *MARCH)),
    }


@pytest.mark.parametrize("name", ["ledger", "approval", "followup"])
def test_no_python_and_no_pairing(plans, name):
    plan = plans[name]
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan has {bad}"
    for spec in re.findall(r"Window \[[^\n]*", plan):
        assert not re.search(r"\], \[\], \[", spec), f"{name} has an unpartitioned window: {spec}"


def test_ledger_period_reaches_visits_scan(plans):
    scans = [line for line in plans["ledger"].splitlines() if "visits.parquet" in line or "admitted_at" in line]
    pushed = " ".join(re.findall(r"PushedFilters: \[[^\]]*\]", plans["ledger"]))
    assert "admitted_at" in pushed, scans[:3]


def test_followup_booking_period_reaches_scan(plans):
    pushed = " ".join(re.findall(r"PushedFilters: \[[^\]]*\]", plans["followup"]))
    assert "created_at" in pushed and "admitted_at" in pushed


def test_scans_read_only_used_columns(tables):
    plan = _plan(ledger.medicine_revenue_lines(tables))
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        assert "advice" not in schema and "test_summary" not in schema


def test_medicine_bills_are_read_once(tables):
    plan = ledger.medicine_revenue_lines(tables)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[bill_id#\d+L,visit_id", plan)) == 1


def _above(lines: list[str], i: int) -> list[str]:
    """Plan operators on the way from line ``i`` up to the root."""
    depth = [len(re.match(r"[ :+\-]*", x).group()) for x in lines]
    out, level = [], depth[i]
    for j in range(i - 1, -1, -1):
        if depth[j] < level:
            out.append(lines[j])
            level = depth[j]
    return out


def _below(lines: list[str], i: int) -> list[str]:
    depth = [len(re.match(r"[ :+\-]*", x).group()) for x in lines]
    end = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
    return lines[i + 1:end]


def _optimized(df) -> list[str]:
    return df._jdf.queryExecution().optimizedPlan().toString().splitlines()


@pytest.mark.parametrize("report", [followup.followup_booked, followup.followup_unbooked, followup.followup_list])
def test_followup_reads_only_visits_of_the_period(tables, report):
    lines = _optimized(report(tables, *MARCH))
    scans = [i for i, line in enumerate(lines) if re.search(r"Relation \[visit_id#\d+L,patient_id", line)]
    assert scans
    for i in scans:
        nearest = next(x for x in _above(lines, i) if "Join" in x or ("Filter" in x and "admitted_at" in x))
        assert "LeftSemi" in nearest or "Filter" in nearest, nearest


def _groups_are_cut(df) -> int:
    """Every group by visit, record or bill reads rows that met a period's keys first."""
    lines = _optimized(df)
    groups = [i for i, line in enumerate(lines)
              if re.search(r"Aggregate \[(visit_id|_visit|record_id)#\d+L(, match_day#\d+)?\], .*(max|bool_or|count)\(|Window \[", line)]
    for i in groups:
        assert any("LeftSemi" in x or "_wanted" in x for x in _below(lines, i)[:6]), lines[i]
    return len(groups)


def test_approval_summary_groups_only_what_is_approved_or_pending(tables):
    assert _groups_are_cut(approval.approval_lines_exact(tables, MARCH)) >= 5


def test_one_day_ledger_groups_only_its_own_rows(tables):
    """Lines, records, treatments and receptions meet the day's visits before any group or rank is formed."""
    day = dt.date(2025, 3, 3)
    assert _groups_are_cut(ledger.service_revenue_lines(tables, period=(day, day))) >= 4
    assert _groups_are_cut(ledger.medicine_revenue_lines(tables, period=(day, day))) >= 3


def _moves_of_lines(df, spark, capsys):
    """How many exchanges of the plan carry item names, so whole lines, when nothing is small enough to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        capsys.readouterr()
        df.explain("formatted")
        plan = capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    return sum(bool(re.match(r"\(\d+\) Exchange\n", part)) and "item_name#" in part.split("\nArguments")[0]
               for part in plan.split("\n\n"))


def test_lines_are_shuffled_once(spark, tables, capsys):
    assert _moves_of_lines(ledger.service_revenue_lines(tables), spark, capsys) == 1
    assert _moves_of_lines(ledger.medicine_revenue_lines(tables), spark, capsys) == 1


@pytest.mark.parametrize("report", [ledger.service_revenue_lines, approval.approval_revenue_lines])
def test_lines_are_not_sorted_for_each_lookup(spark, tables, report):
    """Receipts and records are hashed when they are small enough, though nothing is broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = report(tables)
        df.collect()
        final = _plan(df).split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "ShuffledHashJoin" in final


def test_period_of_many_visits_moves_no_table_to_cut_it(spark, sf_dir, monkeypatch):
    half = (dt.date(2024, 7, 1), dt.date(2025, 3, 31))
    cut = ledger.service_revenue_lines(load_tables(spark, sf_dir), period=half)
    assert any("LeftSemi" in x for x in _optimized(cut))
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 100)
    whole = ledger.service_revenue_lines(load_tables(spark, sf_dir), period=half)
    assert not any("LeftSemi" in x for x in _optimized(whole))
    assert sorted(map(str, cut.collect())) == sorted(map(str, whole.collect()))
    medicine = ledger.medicine_revenue_lines(load_tables(spark, sf_dir), period=half).collect()
    monkeypatch.undo()
    assert sorted(map(str, medicine)) == sorted(map(str, ledger.medicine_revenue_lines(load_tables(spark, sf_dir), period=half).collect()))

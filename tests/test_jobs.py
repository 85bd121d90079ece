import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from wardtally.plans import jobs

from .fixtures import make_tables, service, ts, visit


def _tables(spark):
    return make_tables(spark, visits=[visit(1, admitted_at=ts(2025, 3, 3)), visit(2, admitted_at=ts(2025, 3, 20))],
                       services=[service(1, 1), service(2, 2), service(3, 2)])


def test_run_reports_order_unknown_and_repeats(spark):
    root = tempfile.mkdtemp(prefix="reports-")
    out = jobs.run_reports(_tables(spark), ["revenue_ledger", "nope", "revenue_ledger", "followup_list"],
                           dt.date(2025, 3, 31), root).collect()
    assert [(r.position, r.report) for r in out] == [(1, "revenue_ledger"), (2, "revenue_ledger"),
                                                     (3, "followup_list")]
    assert out[0].rows == 3 and out[1].rows == 3
    assert jobs.run_reports(_tables(spark), ["nope"], dt.date(2025, 3, 31), root).count() == 0


def test_append_strategy_adds_rows(spark):
    root = tempfile.mkdtemp(prefix="reports-")
    settings = {"revenue_ledger": jobs.ReportSettings("today_only", "append")}
    t = _tables(spark)
    first = jobs.run_reports(t, ["revenue_ledger"], dt.date(2025, 3, 20), root, settings).first()
    second = jobs.run_reports(t, ["revenue_ledger"], dt.date(2025, 3, 20), root, settings).first()
    assert (first.rows, second.rows) == (2, 2)


def test_failing_report_fails_the_job(spark):
    t = _tables(spark)
    broken = t.replace(services=t.services.withColumn("total", F.raise_error(F.lit("bad line"))
                                                      .cast("decimal(18,2)")))
    with pytest.raises(Exception, match="bad line"):
        jobs.run_all_reports(broken, dt.date(2025, 3, 31), tempfile.mkdtemp(prefix="reports-"))

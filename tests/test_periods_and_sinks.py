import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from wardtally.functions.export import dates_to_text
from wardtally.functions.expressions import plain_number
from wardtally.functions.periods import assign_date_batch, report_period_bounds
from wardtally.operators.joins import lookup_unique
from wardtally.plans import ledger
from wardtally.sinks import batches, targets

from .fixtures import NOT_YET, make_tables, service, ts, visit


@pytest.mark.parametrize("strategy,today,expected", [
    ("previous_month", dt.date(2024, 3, 15), (dt.date(2024, 2, 1), dt.date(2024, 2, 29))),
    ("previous_month", dt.date(2025, 1, 10), (dt.date(2024, 12, 1), dt.date(2024, 12, 31))),
    ("month_to_date", dt.date(2025, 1, 10), (dt.date(2025, 1, 1), dt.date(2025, 1, 10))),
    ("today_only", dt.date(2025, 1, 10), (dt.date(2025, 1, 10), dt.date(2025, 1, 10))),
    ("no_such_strategy", dt.date(2025, 1, 10), (dt.date(2025, 1, 10), dt.date(2025, 1, 10))),
])
def test_period_bounds(strategy, today, expected):
    assert report_period_bounds(strategy, today) == expected


def test_slices_tile_the_period(spark):
    start, end = dt.date(2024, 1, 1), dt.date(2024, 1, 12)
    slices = [(dt.date(2024, 1, 1), dt.date(2024, 1, 5)), (dt.date(2024, 1, 6), dt.date(2024, 1, 10)),
              (dt.date(2024, 1, 11), dt.date(2024, 1, 12))]
    days = spark.createDataFrame([(start + dt.timedelta(days=i),) for i in range(12)], "d date")
    got = sorted((r.d, r.batch_start, r.batch_end) for r in assign_date_batch(days, "d", start, end, 5).collect())
    want = sorted((d, s, e) for s, e in slices
                  for d in (s + dt.timedelta(days=i) for i in range((e - s).days + 1)))
    assert got == want
    with pytest.raises(ValueError):
        assign_date_batch(days, "d", start, end, 0)
    with pytest.raises(ValueError):
        assign_date_batch(days, "d", start, end, -1)


def test_dates_to_text_keeps_year_one(spark):
    df = spark.createDataFrame([(1, NOT_YET, dt.date(2025, 3, 1), "x"), (2, None, None, None)],
                               "id bigint, t timestamp_ntz, d date, s string")
    rows = dates_to_text(df).collect()
    assert dates_to_text(df).columns == ["id", "t", "d", "s"]
    assert (rows[0].t, rows[0].d, rows[0].s) == ("0001-01-01", "2025-03-01", "x")
    assert (rows[1].t, rows[1].d) == (None, None)


def test_plain_number(spark):
    df = spark.createDataFrame([("2.00",), ("0.50",), ("10.00",), ("12.25",)], "q string").select(
        F.col("q").cast("decimal(18,2)").alias("q"))
    assert [r[0] for r in df.select(plain_number("q")).collect()] == ["2", "0.5", "10", "12.25"]


def test_lookup_unique_fails_on_repeated_key(spark):
    dim = spark.createDataFrame([(1, 7), (1, 8), (2, 9)], "record_id bigint, assistant_id bigint")
    ok = lookup_unique(dim.filter("assistant_id <> 8"), "record_id")
    assert sorted(r.assistant_id for r in ok.collect()) == [7, 9]
    with pytest.raises(Exception, match="several rows"):
        lookup_unique(dim, "record_id").collect()


def _ledger_tables(spark):
    visits = [visit(i, admitted_at=ts(2025, 3, 1 + i % 28)) for i in range(1, 41)]
    svc = [service(i, 1 + i % 40) for i in range(1, 121)]
    return make_tables(spark, visits=visits, services=svc)


def test_overwrite_is_atomic_and_idempotent(spark):
    t = _ledger_tables(spark)
    target = tempfile.mkdtemp(prefix="target-")
    rows = ledger.revenue_ledger(t, dt.date(2025, 3, 1), dt.date(2025, 3, 31))
    targets.load_overwrite(rows.limit(5), target)
    assert targets.target_row_count(spark, target) == 5
    failing = rows.withColumn("revenue", F.when(F.col("visit_id") == 3, F.raise_error(F.lit("boom")))
                              .otherwise(F.col("revenue")))
    with pytest.raises(Exception):
        targets.load_overwrite(failing, target)
    assert targets.target_row_count(spark, target) == 5
    targets.load_overwrite(rows, target)
    targets.load_overwrite(rows, target)
    assert sorted(map(tuple, targets.read_target(spark, target).collect())) == sorted(map(tuple, rows.collect()))


def test_append_and_empty_append(spark):
    t = _ledger_tables(spark)
    target = tempfile.mkdtemp(prefix="target-") + "/t"
    p1 = ledger.revenue_ledger(t, dt.date(2025, 3, 1), dt.date(2025, 3, 10))
    p2 = ledger.revenue_ledger(t, dt.date(2025, 3, 5), dt.date(2025, 3, 31))
    empty = ledger.revenue_ledger(t, dt.date(2020, 1, 1), dt.date(2020, 1, 2))
    targets.load_append(empty, target)
    assert targets.read_target(spark, target).columns == list(ledger.LEDGER_COLUMNS)
    targets.load_append(p1, target)
    targets.load_append(p2, target)
    targets.load_append(empty, target)
    assert targets.target_row_count(spark, target) == p1.count() + p2.count()


def test_clear_columns(spark):
    t = _ledger_tables(spark)
    target = tempfile.mkdtemp(prefix="target-")
    rows = ledger.revenue_ledger(t, dt.date(2025, 3, 1), dt.date(2025, 3, 31))
    targets.load_overwrite(rows, target)
    targets.clear_columns(spark, target, 2, 99)
    out = targets.read_target(spark, target)
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in rows.schema]
    assert out.filter(F.col("admission_date").isNull()).count() == 0
    assert out.filter(F.col("salesperson").isNotNull() | F.col("revenue").isNotNull()).count() == 0


def test_chunks_of_at_most_n_rows(spark):
    df = spark.range(2500).coalesce(1)
    counts = sorted(r.rows for r in targets.load_chunked(df, tempfile.mkdtemp(prefix="chunks-"), 1000).collect())
    assert counts == [500, 1000, 1000]
    unlimited = targets.load_chunked(df, tempfile.mkdtemp(prefix="chunks-"), 0).collect()
    assert [r.rows for r in unlimited] == [2500]


def test_slice_load_resumes_without_duplicates(spark):
    t = _ledger_tables(spark)
    start, end = dt.date(2025, 3, 1), dt.date(2025, 3, 31)
    rows = ledger.revenue_ledger(t, start, end)
    target = tempfile.mkdtemp(prefix="slices-")
    first_half = rows.filter(F.col("admission_date") < F.lit("2025-03-16").cast("date"))
    batches.load_by_slice(first_half, "admission_date", start, end, 5, target)
    done_before = batches.completed_slices(spark, target)
    assert done_before == [dt.date(2025, 3, d) for d in (1, 6, 11)]
    live = targets.live_snapshot(spark, target)
    partial = assign_date_batch(rows, "admission_date", start, end, 5).filter(
        F.col("batch_start") == F.lit("2025-03-16").cast("date")).limit(1)
    partial.write.mode("append").partitionBy("batch_start").parquet(live)
    counts = batches.load_by_slice(rows, "admission_date", start, end, 5, target, resume=True)
    fresh = batches.load_by_slice(rows, "admission_date", start, end, 5, tempfile.mkdtemp(prefix="slices-"))
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, fresh.collect()))
    back = targets.read_target(spark, target).drop("batch_start", "batch_end").select(*rows.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
    with pytest.raises(ValueError):
        batches.load_by_slice(rows, "admission_date", start, end, 0, target)


def test_stopped_load_resumes_from_its_own_slices(spark):
    start, end = dt.date(2025, 3, 1), dt.date(2025, 3, 12)
    target = tempfile.mkdtemp(prefix="slices-")
    days = [(i, start + dt.timedelta(days=i)) for i in range(12)]
    old = spark.createDataFrame([(-1, start)], "n int, d date")
    rows = spark.createDataFrame(days, "n int, d date")
    batches.load_by_slice(old, "d", start, end, 2, target)
    # Made up for the test: the rows from the seventh day on cannot be computed.
    broken = rows.withColumn("n", F.when(F.col("n") < 6, F.col("n")).otherwise(F.raise_error(F.lit("lost")).cast("int")))
    with pytest.raises(Exception, match="lost"):
        batches.load_by_slice(broken, "d", start, end, 2, target)
    assert [r.n for r in targets.read_target(spark, target).collect()] == [-1]
    later = rows.withColumn("n", F.col("n") + 100)
    batches.load_by_slice(later, "d", start, end, 2, target, resume=True)
    assert sorted(r.n for r in targets.read_target(spark, target).collect()) == [0, 1, 2, 3, *range(104, 112)]
    batches.load_by_slice(later, "d", start, end, 2, target, resume=True)
    assert sorted(r.n for r in targets.read_target(spark, target).collect()) == [*range(100, 112)]


def test_replaced_partition_may_end_empty(spark):
    target = tempfile.mkdtemp(prefix="months-")
    rows = spark.createDataFrame([(1, dt.date(2025, 1, 1)), (2, dt.date(2025, 2, 1)), (3, dt.date(2025, 2, 1))], "n int, m date")
    targets.load_overwrite(rows, target, partition_by=["m"])
    held = lambda: sorted((r.n, r.m.month) for r in targets.read_target(spark, target).collect())
    targets.replace_partition(rows.filter("n = 3"), target, "m", "2025-02-01")
    assert held() == [(1, 1), (3, 2)]
    targets.replace_partition(rows.filter("n > 9"), target, "m", "2025-02-01")
    assert held() == [(1, 1)]
    targets.load_append(rows.filter("n = 2"), target)
    assert held() == [(1, 1), (2, 2)]


def test_append_to_partitioned_targets(spark):
    """Appends add exactly their rows, whatever the target's partitions, and leave its files as they are."""
    import glob
    rows = spark.createDataFrame([(i, dt.date(2025, 1 + i % 3, 1)) for i in range(9)], "n int, m date")
    more = spark.createDataFrame([(i, dt.date(2025, 2 + i % 3, 1)) for i in range(20, 25)], "n int, m date")
    by_month, by_slice = tempfile.mkdtemp(prefix="months-"), tempfile.mkdtemp(prefix="slices-")
    targets.load_overwrite(rows, by_month, partition_by=["m"])
    batches.load_by_slice(rows, "m", dt.date(2025, 1, 1), dt.date(2025, 4, 1), 31, by_slice)
    labelled = assign_date_batch(more, "m", dt.date(2025, 1, 1), dt.date(2025, 4, 1), 31)
    held = lambda target: sorted(r.n for r in targets.read_target(spark, target).collect())
    for target, added in ((by_month, more), (by_slice, labelled)):
        files = set(glob.glob(f"{target}/**/*.parquet", recursive=True))
        targets.load_append(added, target)
        targets.load_append(added.filter("n = 20"), target)
        assert held(target) == [*range(9), 20, 20, 21, 22, 23, 24]
        assert files < set(glob.glob(f"{target}/**/*.parquet", recursive=True))
    # Of the appended rows, 20 and 23 lie in April; a later replacement takes their place.
    april = spark.createDataFrame([(99, dt.date(2025, 4, 1))], "n int, m date")
    targets.replace_partition(april, by_month, "m", "2025-04-01")
    assert held(by_month) == [*range(9), 21, 22, 24, 99]
    targets.load_append(april, by_month)
    assert held(by_month) == [*range(9), 21, 22, 24, 99, 99]


def test_slice_load_builds_only_the_slices_of_each_commit(spark):
    start, end = dt.date(2025, 3, 1), dt.date(2025, 3, 12)
    asked = []

    def report(low, high):
        asked.append((low, high))
        return spark.createDataFrame([(d,) for i in range((high - low).days + 1) if (d := low + dt.timedelta(days=i))], "d date")

    counts = batches.load_by_slice(report, "d", start, end, 2, tempfile.mkdtemp(prefix="slices-"))
    assert asked == [(dt.date(2025, 3, d), dt.date(2025, 3, d + 3)) for d in (1, 5, 9)]
    assert [r.rows for r in counts.collect()] == [2] * 6


def test_resumed_load_builds_only_what_is_missing(spark):
    start, end = dt.date(2025, 3, 1), dt.date(2025, 3, 12)
    asked, target = [], tempfile.mkdtemp(prefix="slices-")

    def report(low, high):
        asked.append((low.day, high.day))
        if asked == [(1, 4), (5, 8)]:
            raise OSError("stopped")
        return spark.createDataFrame([(d,) for i in range((high - low).days + 1) if (d := low + dt.timedelta(days=i))], "d date")

    with pytest.raises(OSError, match="stopped"):
        batches.load_by_slice(report, "d", start, end, 2, target)
    counts = batches.load_by_slice(report, "d", start, end, 2, target, resume=True)
    assert asked == [(1, 4), (5, 8), (5, 8), (9, 12)]
    assert [r.rows for r in counts.collect()] == [2] * 6


def test_chunks_leave_no_empty_file(spark):
    import glob

    import pyarrow.parquet as pq
    target = tempfile.mkdtemp(prefix="chunks-")
    targets.load_chunked(spark.range(0, 45, 1, 7).filter("id > 9"), target, 10)
    sizes = [pq.read_metadata(f).num_rows for f in glob.glob(f"{target}/snap-*/*.parquet")]
    assert sum(sizes) == 35 and min(sizes) > 0 and max(sizes) <= 10


def test_chunks_keep_alike_rows_together(spark):
    target = tempfile.mkdtemp(prefix="chunks-")
    rows = spark.range(0, 4000, 1, 7).selectExpr("id", "id % 40 AS visit")
    targets.load_chunked(rows, target, 0, together=["visit"])
    files = targets.read_target(spark, target).selectExpr("visit", "input_file_name() AS file")
    assert files.distinct().count() == 40 and files.count() == 4000


def test_scan_fails_on_wrong_type_or_missing_column(spark):
    from wardtally.sources.tables import SchemaMismatch, scan_table
    folder = tempfile.mkdtemp(prefix="src-")
    spark.createDataFrame([(1, "x")], "exam_id string, record_id string").write.parquet(f"{folder}/exams.parquet")
    with pytest.raises(SchemaMismatch, match="exam_id"):
        scan_table(spark, folder, "exams")
    spark.createDataFrame([(1, 2)], "exam_id bigint, record_id bigint").write.parquet(f"{folder}/exams2.parquet")
    from wardtally.schemas import TABLES
    with pytest.raises(SchemaMismatch, match="missing column reason"):
        scan_table(spark, folder, "exams2", TABLES["exams"])

import os
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wardtally.operators import joins
from wardtally.plans import ledger
from wardtally.streaming import jobs


def _split(df, folder, parts, order="line_id"):
    """Write ``df`` as ``parts`` files, in ``order``, the way an append-only feed would deliver them."""
    os.makedirs(folder, exist_ok=True)
    ranked = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return [f"{folder}/part{i:03d}" for i in range(1, parts + 1)]


def _feed(spark, parts, source):
    """Move one prepared chunk into the watched folder as a single new file."""
    os.makedirs(source, exist_ok=True)
    for p in parts:
        name = [f for f in os.listdir(p) if f.endswith(".parquet")][0]
        os.link(os.path.join(p, name), os.path.join(source, os.path.basename(p) + ".parquet"))


def _rows(df):
    return Counter(tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_daily_revenue_stream_restarts_without_loss(spark, tables):
    work = tempfile.mkdtemp(prefix="stream-")
    parts = _split(tables.services, f"{work}/parts", 4)
    source, sink, ckpt = f"{work}/source", f"{work}/sink", f"{work}/ckpt"
    _feed(spark, parts[:2], source)
    jobs.daily_revenue_stream(spark, source, sink, ckpt, files_per_trigger=1)
    _feed(spark, parts[2:], source)
    out = jobs.daily_revenue_stream(spark, source, sink, ckpt, files_per_trigger=1)
    batch = (tables.services.filter(F.col("quantity") != 0)
             .groupBy(F.to_date("performed_at").alias("service_date"))
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.sum(F.col("total") - F.col("other_source")).cast("double").alias("revenue")))
    assert _rows(out) == _rows(batch)


def test_booking_counts_stream(spark, tables):
    work = tempfile.mkdtemp(prefix="stream-")
    parts = _split(tables.appointments, f"{work}/parts", 3, order="appointment_id")
    _feed(spark, parts, f"{work}/source")
    out = jobs.booking_counts_stream(spark, f"{work}/source", f"{work}/sink", f"{work}/ckpt", files_per_trigger=1)
    batch = (tables.appointments.groupBy(F.to_date("created_at").alias("created_date"), "room_id")
             .agg(F.count(F.lit(1)).alias("appointments"), F.countDistinct("visit_id").alias("visits")))
    assert _rows(out.select(*batch.columns)) == _rows(batch)


def test_service_lines_stream_matches_batch(spark, tables):
    work = tempfile.mkdtemp(prefix="stream-")
    parts = _split(tables.services, f"{work}/parts", 3)
    source, sink, ckpt = f"{work}/source", f"{work}/sink", f"{work}/ckpt"
    _feed(spark, parts[:1], source)
    jobs.service_lines_stream(tables, source, sink, ckpt, files_per_trigger=1)
    _feed(spark, parts[1:], source)
    out = jobs.service_lines_stream(tables, source, sink, ckpt, files_per_trigger=1)
    assert _rows(out) == _rows(ledger.service_revenue_lines(tables))


def test_reading_the_stream_result_moves_no_lines(spark, tables, monkeypatch):
    """The rows of one batch are all current; a batch of very many visits gives the same rows."""
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 100)
    work = tempfile.mkdtemp(prefix="stream-")
    _feed(spark, _split(tables.services, f"{work}/parts", 1), f"{work}/source")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = jobs.service_lines_stream(tables, f"{work}/source", f"{work}/sink", f"{work}/ckpt")
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    assert _rows(out) == _rows(ledger.service_revenue_lines(tables))


def test_merged_batches_change_no_result(spark, tables, monkeypatch):
    """Lines fed in five batches, with a merge before every second one and one merge that fails."""
    monkeypatch.setattr(jobs, "MERGE_AFTER", 2)
    work = tempfile.mkdtemp(prefix="stream-")
    parts = _split(tables.services, f"{work}/parts", 5, order=F.xxhash64("line_id"))
    source, sink, ckpt = f"{work}/source", f"{work}/sink", f"{work}/ckpt"
    _feed(spark, parts[:3], source)
    jobs.service_lines_stream(tables, source, sink, ckpt, files_per_trigger=1)
    _feed(spark, parts[3:], source)
    write_text = jobs.write_text

    def stop(spark, path, text):
        if "/rows.merged" in path:
            raise OSError("stopped while merging")
        write_text(spark, path, text)

    monkeypatch.setattr(jobs, "write_text", stop)
    with pytest.raises(Exception, match="stopped while merging"):
        jobs.service_lines_stream(tables, source, sink, ckpt, files_per_trigger=1)
    monkeypatch.setattr(jobs, "write_text", write_text)
    out = jobs.service_lines_stream(tables, source, sink, ckpt, files_per_trigger=1)
    assert jobs._merged(spark, f"{sink}/rows")[1] >= 3
    assert _rows(out) == _rows(ledger.service_revenue_lines(tables))

    one = tables.services.filter("visit_id IS NOT NULL").select("visit_id").limit(1)
    visit = spark.createDataFrame(one.collect(), one.schema)
    lines = jobs.lines_of_visits(spark, f"{sink}/arrived", visit)
    assert _rows(lines) == _rows(tables.services.join(visit, "visit_id", "left_semi").select(*lines.columns))
    buckets = {re.search(rf"{jobs.BUCKET}=(\d+)", f)[1] for f in lines.inputFiles()}
    read = lines._jdf.queryExecution().executedPlan().toString()
    assert len(buckets) > 50 and re.search(rf"PartitionFilters: \[[^\]]*{jobs.BUCKET}#\d+ = ", read)

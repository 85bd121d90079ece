"""Streaming versions of the ledger inputs.

Each job reads a table as a stream of appended files and keeps its state in a
checkpoint under the shared checkpoint folder.  A micro-batch writes its
results to a folder of its own in the sink, named by the batch; readers take
each key from the latest batch that holds it.  Nothing is swapped in place,
and a batch replayed after a failure rewrites only its own folder, so no row
is lost or counted twice.  A sink therefore belongs to one checkpoint.  Now
and then the batches so far are merged into one table beside the sink, so that
readers and later batches do not open ever more files.  Late
rows are never dropped (there is no watermark): the state is keyed by
calendar day, visit or booking, so a late row updates its own key.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ..functions.expressions import day
from ..plans import ledger
from ..operators import joins
from ..operators.joins import bounded_broadcast, join_semi
from ..schemas import TABLES
from ..sinks.targets import path_exists, read_lines, rebalanced, write_text
from ..sources.tables import Tables

# Batches written since the last merge from which on they are merged.
MERGE_AFTER = 50
MERGED_FILE = "_MERGED"
# Stored service lines lie in this many folders by visit, so that a small batch reads few of them.
LINE_BUCKETS = 64
BUCKET = "visit_bucket"
STORED_LINES = StructType([*TABLES["services"].fields, StructField(BUCKET, IntegerType())])


def stream_table(spark: SparkSession, source: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A source table as a stream of appended files, with its declared schema.

    ``source`` is a folder (or glob) that receives new Parquet files.
    """
    reader = spark.readStream.schema(TABLES[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _run(df: DataFrame, mode: str, batch_fn: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    query = (df.writeStream.outputMode(mode).foreachBatch(batch_fn)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def write_batch(rows: DataFrame, sink: str, batch_id: int) -> None:
    parts = [c for c in (BUCKET,) if c in rows.columns]
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*parts)
     .parquet(f"{sink}/batch_id={batch_id}"))


def _merged(spark: SparkSession, sink: str) -> tuple[str, int]:
    """Folder of the merged batches and the last batch in it; ('', -1) before the first merge."""
    lines = read_lines(spark, f"{sink}.merged/{MERGED_FILE}")
    return (f"{sink}.merged/{lines[0]}", int(lines[1])) if lines else ("", -1)


def read_batches(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """Rows of all batches written so far, with their ``batch_id``; none before the first batch."""
    schema = StructType([*[f for f in schema.fields if f.name != BUCKET], StructField("batch_id", LongType()),
                         *[f for f in schema.fields if f.name == BUCKET]])
    if not path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    folder, last = _merged(spark, sink)
    rows = spark.read.schema(schema).parquet(sink)
    if not folder:
        return rows
    return spark.read.schema(schema).parquet(folder).unionByName(rows.filter(F.col("batch_id") > last))


def merge_batches(spark: SparkSession, sink: str, schema: StructType, before: int,
                  latest: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Merge the batches ``before`` a batch, once there are many, into one table of the rows that ``latest`` keeps.

    Rows keep their ``batch_id``.  The merged table counts once it is
    complete; a stop before that leaves the batches as they were.  The batch
    in progress is never merged, since it may be written again.  Folders of
    merged batches are no longer read and may be removed by a retention job.
    """
    if before - 1 - _merged(spark, sink)[1] < MERGE_AFTER:
        return
    rows = latest(read_batches(spark, sink, schema).filter(F.col("batch_id") < before))
    name = uuid.uuid4().hex
    parts = [c for c in (BUCKET,) if c in rows.columns]
    (rebalanced(rows, parts) if parts else rows).write.partitionBy(*parts).parquet(f"{sink}.merged/{name}")
    write_text(spark, f"{sink}.merged/{MERGED_FILE}", f"{name}\n{before - 1}")


def keep_latest(totals: DataFrame, keys: list[str], sink: str, checkpoint: str) -> DataFrame:
    """Write the totals that each batch changes; return every key's total in the latest batch that holds it."""
    values = [c for c in totals.columns if c not in keys]
    schema = totals.schema

    def latest(rows: DataFrame) -> DataFrame:
        return (rows.groupBy(*keys).agg(F.max_by(F.struct(*values, "batch_id"), "batch_id").alias("latest"))
                .select(*keys, "latest.*"))

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_batches(batch.sparkSession, sink, schema, batch_id, latest)
        write_batch(batch, sink, batch_id)

    _run(totals, "update", write, checkpoint)
    return latest(read_batches(totals.sparkSession, sink, schema)).drop("batch_id")


def daily_revenue_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Daily service revenue (quantity not 0) from a stream of service lines; returns the sink's latest state."""
    lines = stream_table(spark, source, "services", files_per_trigger).filter(F.col("quantity") != 0)
    daily = lines.groupBy(day("performed_at").alias("service_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("total") - F.col("other_source")).alias("revenue"))
    return (keep_latest(daily, ["service_date"], target, checkpoint)
            .select("service_date", "lines", F.col("revenue").cast("double").alias("revenue")))


def booking_counts_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Bookings and distinct visits per creation day and room from a stream of appointments.

    The state counts bookings per (day, room, visit); distinct visits are
    then a plain count over the sink, which streaming aggregation cannot do
    directly.
    """
    appts = stream_table(spark, source, "appointments", files_per_trigger)
    per_visit = appts.groupBy(day("created_at").alias("created_date"), "room_id", "visit_id").agg(
        F.count(F.lit(1)).alias("appointments"))
    return (keep_latest(per_visit, ["created_date", "room_id", "visit_id"], target, checkpoint)
            .groupBy("created_date", "room_id")
            .agg(F.sum("appointments").cast("bigint").alias("appointments"), F.count(F.lit(1)).alias("visits")))


def _bucket(visit_id: str = "visit_id") -> Column:
    return F.pmod(F.xxhash64(visit_id), F.lit(LINE_BUCKETS)).cast("int")


def lines_of_visits(spark: SparkSession, arrived: str, ids: DataFrame) -> DataFrame:
    """All lines stored so far of the visits in ``ids``; opens only the buckets that hold such visits."""
    buckets = [r[0] for r in ids.select(_bucket()).distinct().collect()]
    lines = read_batches(spark, arrived, STORED_LINES).filter(F.col(BUCKET).isin(buckets))
    return join_semi(lines, ids, "visit_id").select(*TABLES["services"].fieldNames())


def service_lines_stream(t: Tables, source: str, target: str, checkpoint: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Ledger-form service lines kept current while service lines arrive.

    A late line can change the specialty or reception match of lines emitted
    earlier, so each batch recomputes the visits that it touches, and only
    these, from all of their lines stored so far.  The sink holds three
    tables: the lines as they arrived, in buckets of visits, the recomputed
    rows, and, written last, the visits that a batch has recomputed.  Lines
    without a visit never reach the ledger and are not stored.
    """
    spark = t.spark
    arrived, rows, visits = (f"{target}/{name}" for name in ("arrived", "rows", "visits"))
    visit_schema = t.visits.select("visit_id").schema

    def latest_visits(found: DataFrame) -> DataFrame:
        return found.groupBy("visit_id").agg(F.max("batch_id").alias("batch_id"))

    def latest_rows(found: DataFrame) -> DataFrame:
        # Only visits that several batches have recomputed have older rows; these few go to the rows, not all rows to them.
        again = (read_batches(spark, visits, visit_schema).groupBy("visit_id")
                 .agg(F.max("batch_id").alias("_latest"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n"))
        return (found.join(bounded_broadcast(again, again.count()), "visit_id", "left")
                .filter(F.col("_latest").isNull() | (F.col("batch_id") == F.col("_latest"))).select(*found.columns))

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_batches(spark, arrived, STORED_LINES, batch_id)
        merge_batches(spark, rows, ledger.LINE_SCHEMA, batch_id, latest_rows)
        merge_batches(spark, visits, visit_schema, batch_id, latest_visits)
        write_batch(batch.filter(F.col("visit_id").isNotNull()).withColumn(BUCKET, _bucket()), arrived, batch_id)
        touched = (read_batches(spark, arrived, STORED_LINES).filter(F.col("batch_id") == batch_id)
                   .select("visit_id").distinct())
        count = touched.count()
        ids = bounded_broadcast(touched, count)
        stored = t.replace(services=lines_of_visits(spark, arrived, ids))
        # Too many visits to broadcast would move every other table once more, only to cut it.
        cut = stored if count > joins.BROADCAST_ROW_LIMIT else ledger.tables_of_visits(stored, ids)
        write_batch(ledger.service_revenue_lines(cut), rows, batch_id)
        write_batch(touched, visits, batch_id)

    _run(stream_table(spark, source, "services", files_per_trigger), "append", write, checkpoint)
    return latest_rows(read_batches(spark, rows, ledger.LINE_SCHEMA)).select(*ledger.LINE_COLUMNS)

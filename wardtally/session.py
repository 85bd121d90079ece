"""Spark session settings the reports rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every report job needs: calendar days are computed in UTC so that
# "day of a timestamp" never depends on the machine zone, year-1 placeholder
# dates are read as written, adaptive execution may re-plan joins and split
# skewed partitions at run time, and partition overwrites replace only the
# partitions written.  Report rows repeat the same names and take some twenty
# times their shuffled size in memory, so tasks are given half of Spark's usual
# amount; look-ups that stay below it are hashed, which spares sorting the lines.
REPORT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.datetimeRebaseModeInRead": "CORRECTED",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInRead": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A join on (visit, day) may reuse a partitioning on visit alone, so the
    # same-day reception join does not reshuffle lines already split by visit.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the report settings to an existing session (runtime confs only)."""
    for key, value in REPORT_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "wardtally", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the report settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in REPORT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming state or stage report targets put
    them here, so that a lost executor never takes the only copy with it.
    When the setting is absent, the context's checkpoint folder is used.  A
    session on one machine may do without either and then uses a folder under
    its warehouse location; on a cluster that is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors and the driver share")
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = f"{warehouse.rstrip('/')}/_wardtally_checkpoints"
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of ``name``."""
    import uuid
    return f"{checkpoint_dir(spark)}/{name}/{uuid.uuid4().hex}"

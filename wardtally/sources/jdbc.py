"""Parallel extraction from a relational database through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(spark: SparkSession, url: str, table_or_query: str, *, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int = 8, predicates: list[str] | None = None,
              properties: dict[str, str] | None = None, fetch_size: int = 10000) -> DataFrame:
    """Read a table or a query result in parallel slices.

    Slices come either from a numeric ``partition_column`` between bounds
    (``num_partitions`` ranges) or from explicit ``predicates`` (one slice
    each, e.g. one per admission month).  A text starting with ``SELECT`` is
    read as a query.  Credentials and driver go in ``properties``.
    """
    props = dict(properties or {})
    source = table_or_query.strip()
    if source.lower().startswith("select"):
        source = f"({source}) AS extract_query"
    if predicates:
        return spark.read.jdbc(url, source, predicates=predicates, properties=props)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source) \
        .option("fetchsize", fetch_size)
    for k, v in props.items():
        reader = reader.option(k, v)
    if partition_column:
        if lower_bound is None or upper_bound is None:
            raise ValueError("partitioned JDBC reads need lower_bound and upper_bound")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()

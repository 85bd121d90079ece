"""Top-1 per group with a total, explicit order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each group under ``order``.

    ``order`` must break every tie (end it with a unique id) so the pick is
    deterministic.  Spark plans a partial per-partition top-1 before the
    shuffle (``WindowGroupLimit``), so a huge group ships one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .filter(F.col("_rank") == 1).drop("_rank"))

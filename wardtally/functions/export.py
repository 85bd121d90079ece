"""Export formatting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType


def date_columns(df: DataFrame) -> list[str]:
    """Names of the date and timestamp columns."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (DateType, TimestampType, TimestampNTZType))]


def dates_to_text(df: DataFrame) -> DataFrame:
    """Render every date and timestamp column as 'YYYY-MM-DD' text, dropping the time of day.

    Column order and all other columns are kept; NULL stays NULL.
    """
    dated = date_columns(df)
    cols = []
    for name in df.columns:
        quoted = F.col("`" + name.replace("`", "``") + "`")
        cols.append(F.date_format(F.to_date(quoted), "yyyy-MM-dd").alias(name) if name in dated else quoted)
    return df.select(*cols)

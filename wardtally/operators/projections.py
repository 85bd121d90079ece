"""Projections that line union branches up by name and type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def project_conform(df: DataFrame, schema: StructType, constants: Mapping[str, object] | None = None) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types.

    Columns missing from ``df`` take a value from ``constants`` when given,
    else NULL, so branches built from different tables union by position and
    by name.  Columns already of the right type are not cast.
    """
    constants = dict(constants or {})
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name in constants:
            cols.append(F.lit(constants[f.name]).cast(f.dataType).alias(f.name))
        elif f.name not in have:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif have[f.name] == f.dataType:
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def union_branches(*branches: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Stack branches by column name, keeping duplicates (UNION ALL)."""
    if schema is not None:
        branches = tuple(project_conform(b, schema) for b in branches)
    out = branches[0]
    for b in branches[1:]:
        out = out.unionByName(b)
    return out


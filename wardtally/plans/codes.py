"""Code-list look-ups from the catalog table.

The catalog holds every small code list of the hospital (rooms, departments,
staff, service groups, referrers, address levels).  It stays a few thousand
rows whatever the data volume, so look-ups broadcast it once its measured
size is under the bound (``operators.joins.bounded_broadcast``); a larger
catalog falls back to shuffle joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast, ids_named
from ..sources.tables import Tables


def small(t: Tables, df: DataFrame, source: str = "catalog") -> DataFrame:
    return bounded_broadcast(df, t.dimension_rows[source])


def unique_catalog(t: Tables) -> DataFrame:
    """The catalog with one row per (kind, id).

    (kind, id) is measured once per table set; only a catalog that repeats
    keys pays for a de-duplication, so look-ups normally broadcast a plain
    filtered scan with no shuffle at all.
    """
    return t.memo("unique_catalog",
                  lambda: t.catalog.dropDuplicates(["kind", "id"]) if t.catalog_keys_repeat else t.catalog)


def kind_rows(t: Tables, kind: str) -> DataFrame:
    return unique_catalog(t).filter(F.col("kind") == kind)


def names(t: Tables, kind: str, id_name: str, name_name: str) -> DataFrame:
    """(id, name) of one catalog kind, ready to broadcast."""
    return small(t, kind_rows(t, kind).select(F.col("id").alias(id_name), F.col("name").alias(name_name)))


def referrer_group_names(catalog: DataFrame) -> DataFrame:
    """Each referrer with its code, name, group id and group name (no default labels)."""
    referrers = (catalog.filter(F.col("kind") == "referrer")
                 .select(F.col("id").alias("referrer_id"), F.col("code").alias("referrer_code"),
                         F.col("name").alias("referrer_name"), F.col("parent_id").alias("group_id"))
                 .dropDuplicates(["referrer_id"]))
    groups = ids_named(catalog, "referrer_group", "group_id", "group_name")
    return referrers.join(groups, on="group_id", how="left").select(
        "referrer_id", "referrer_code", "referrer_name", "group_id", "group_name")


def referrers(t: Tables) -> DataFrame:
    """Referrers with their group, as a measured code list (broadcast under the bound)."""
    def build() -> DataFrame:
        cat = unique_catalog(t)
        refs = cat.filter(F.col("kind") == "referrer").select(
            F.col("id").alias("referrer_id"), F.col("code").alias("referrer_code"),
            F.col("name").alias("referrer_name"), F.col("parent_id").alias("group_id"))
        groups = small(t, cat.filter(F.col("kind") == "referrer_group").select(
            F.col("id").alias("group_id"), F.col("name").alias("group_name")))
        return small(t, refs.join(groups, "group_id", "left").select(
            "referrer_id", "referrer_code", "referrer_name", "group_id", "group_name"))
    return t.memo("referrers", build)

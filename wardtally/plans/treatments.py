"""Treatments: effective location and the first treatment of each medical record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.windows import first_per_group

FIRST_TREATMENT_COLUMNS = ("room_id", "department_id", "performing_room_id",
                           "performing_department_id", "performer_id", "assistant_id")


def effective_location(treatments: DataFrame) -> DataFrame:
    """Replace ordering room and department by the performing ones when a request text is present.

    Present means at least one character (spaces count); NULL and '' keep the
    ordering values.  The chosen value is copied even when NULL.
    """
    present = F.coalesce(F.length("request_text") > 0, F.lit(False))
    return (treatments
            .withColumn("room_id", F.when(present, F.col("performing_room_id")).otherwise(F.col("room_id")))
            .withColumn("department_id",
                        F.when(present, F.col("performing_department_id")).otherwise(F.col("department_id"))))


def treatment_effective_location(treatments: DataFrame) -> DataFrame:
    return effective_location(treatments).select("treatment_id", "room_id", "department_id")


# Order of treatments within a record: earliest time first (NULL times last),
# then the longer request text (a NULL text before any text), then the
# smaller id, so the pick never depends on row order.
def first_treatment_order() -> list[Column]:
    return [F.col("treated_at").asc_nulls_last(),
            F.col("request_text").isNull().desc(),
            F.length("request_text").desc(),
            F.col("treatment_id").asc()]


def first_treatment_per_record(treatments: DataFrame) -> DataFrame:
    """The first treatment of each record with its effective location and staff."""
    cols = ["record_id", "treatment_id", "treated_at", "request_text", "room_id",
            "department_id", "performing_room_id", "performing_department_id",
            "performer_id", "assistant_id"]
    first = first_per_group(treatments.select(*cols), ["record_id"], first_treatment_order())
    return effective_location(first).select("record_id", "treatment_id", *FIRST_TREATMENT_COLUMNS)


def treatment_first_attributes(treatments: DataFrame) -> DataFrame:
    """Every treatment with the attributes of its record's first treatment."""
    first = first_treatment_per_record(treatments).withColumnRenamed("treatment_id", "first_treatment_id")
    return (treatments.select("treatment_id", "record_id")
            .join(first, on="record_id", how="inner")
            .select("treatment_id", "record_id", "first_treatment_id", *FIRST_TREATMENT_COLUMNS))

"""Service lines: validity, invoice proration, group codes, places and receptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import labels as L
from ..functions.expressions import day, to_double
from ..operators.filters import exclude_code_keep_null, filter_valid
from ..operators.joins import join_same_day, join_within_groups, left_join_skip_nulls, same_day_counts
from ..sources.tables import Tables
from . import codes
from .treatments import first_treatment_per_record
from .visits import real_patient


def valid_service_invoices(invoices: DataFrame) -> DataFrame:
    """Service payment receipts that are not voided."""
    return (filter_valid(invoices, invoice_type=L.SERVICE_PAYMENT_INVOICE, is_void=0)
            .select("invoice_id", "visit_id", "amount", "discount"))


def discount_share() -> Column:
    """Share of the receipt discount carried by a line, in proportion to its patient amount.

    Multiplies before dividing; a missing receipt, a NULL operand or a zero
    receipt amount gives 0 instead of failing.
    """
    amount = F.col("inv_amount").cast("double")
    share = F.when(amount != 0, F.col("patient_amount").cast("double")
                   * F.col("inv_discount").cast("double") / amount)
    return F.coalesce(share, F.lit(0.0))


def with_invoice(services: DataFrame, invoices: DataFrame, row_id: str = "line_id") -> DataFrame:
    """Left join each line's valid service receipt amount and discount."""
    inv = valid_service_invoices(invoices).select(
        "invoice_id", F.col("amount").alias("inv_amount"), F.col("discount").alias("inv_discount"))
    return left_join_skip_nulls(services, inv, "invoice_id", row_id)


def prorated_columns() -> dict[str, Column]:
    share = F.col("share")
    return {
        "revenue": to_double(F.col("total") - F.col("other_source")) - share,
        "patient_pay": to_double(F.col("self_pay")) - share,
    }


def invoice_discount_proration(services: DataFrame, invoices: DataFrame) -> DataFrame:
    s = with_invoice(services.select("line_id", "invoice_id", "patient_amount", "total",
                                     "other_source", "self_pay"), invoices)
    s = s.withColumn("share", discount_share())
    return s.select("line_id", "invoice_id", "share",
                    *[c.alias(n) for n, c in prorated_columns().items()])


def category(group_id: Column) -> Column:
    return F.when(group_id.isin(list(L.MEDICINE_GROUP_IDS)), F.lit(L.MEDICINE)).otherwise(F.lit(L.PROCEDURE))


def with_group_codes(t: Tables, services: DataFrame) -> DataFrame:
    groups = codes.small(t, codes.kind_rows(t, "service_group").select(
        F.col("id").alias("group_id"), F.col("code").alias("_g_code"), F.col("name").alias("_g_name")))
    subgroups = codes.small(t, codes.kind_rows(t, "service_subgroup").select(
        F.col("id").alias("subgroup_id"), F.col("code").alias("_sg_code"), F.col("name").alias("_sg_name")))
    return (services.join(groups, "group_id", "left").join(subgroups, "subgroup_id", "left")
            .withColumn("category", category(F.col("group_id")))
            .withColumn("subgroup_code", F.coalesce("_sg_code", "_g_code"))
            .withColumn("subgroup_name", F.coalesce("_sg_name", "_g_name"))
            .withColumn("group_code", F.col("_g_code"))
            .drop("_g_code", "_g_name", "_sg_code", "_sg_name"))


def service_line_group_codes(t: Tables) -> DataFrame:
    return with_group_codes(t, t.services.select("line_id", "group_id", "subgroup_id")).select(
        "line_id", "category", "subgroup_code", "subgroup_name", "group_code")


def first_treatment_columns(treatments: DataFrame) -> DataFrame:
    """The first treatment of each record as ``ft_*`` columns."""
    return first_treatment_per_record(treatments).select(
        "record_id",
        F.col("room_id").alias("ft_room_id"), F.col("department_id").alias("ft_department_id"),
        F.col("assistant_id").alias("ft_assistant_id"), F.col("performer_id").alias("ft_performer_id"))


def with_first_treatment(services: DataFrame, treatments: DataFrame) -> DataFrame:
    """Add the record's first treatment as ``ft_*`` columns (NULL without treatments)."""
    return services.join(first_treatment_columns(treatments), on="record_id", how="left")


STAFF_PLACE_COLUMNS = ("ordering_department", "ordering_room", "performing_department",
                       "performing_room", "ordering_doctor_id", "ordering_doctor",
                       "performer_id", "performer")


def with_staff_places(t: Tables, lines: DataFrame, treating_doctor: bool = False) -> DataFrame:
    """Name ordering places and doctor (from the first treatment) and performing ones (from the line).

    With ``treating_doctor`` the performer is the first treatment's performer
    instead of the line's.  Each role joins its own broadcast copy of the
    code list, renamed to the role's key column.
    """
    rooms = codes.kind_rows(t, "room")
    depts = codes.kind_rows(t, "department")
    staff = codes.kind_rows(t, "staff")
    df = lines.withColumn("performer_id", F.col("ft_performer_id")) if treating_doctor else lines
    roles = [(depts, "ft_department_id", "ordering_department"), (rooms, "ft_room_id", "ordering_room"),
             (depts, "performing_department_id", "performing_department"),
             (rooms, "performing_room_id", "performing_room"),
             (staff, "ft_assistant_id", "ordering_doctor"), (staff, "performer_id", "performer")]
    for dim, key, out in roles:
        df = df.join(codes.small(t, dim.select(F.col("id").alias(key), F.col("name").alias(out))), key, "left")
    return df.withColumn("ordering_doctor_id", F.col("ft_assistant_id"))


def service_line_staff_places(t: Tables) -> DataFrame:
    s = t.services.select("line_id", "record_id", "performing_room_id", "performing_department_id",
                          "performer_id")
    return with_staff_places(t, with_first_treatment(s, t.treatments)).select(
        "line_id", *STAFF_PLACE_COLUMNS)


def service_reception_type(services: DataFrame, receptions: DataFrame) -> DataFrame:
    """Every (line, same-day reception) pair, or the line alone with 'DTB'."""
    r = receptions.select("visit_id", "reception_id", day("received_at").alias("_day"))
    s = services.select("line_id", "visit_id", day("performed_at").alias("_day"))
    return (s.join(r, on=["visit_id", "_day"], how="left")
            .select("line_id", "reception_id",
                    F.when(F.col("reception_id").isNotNull(), F.lit(L.SAME_DAY_RECEPTION))
                    .otherwise(F.lit(L.NO_SAME_DAY_RECEPTION)).alias("reception_type")))


def with_same_day_receptions(lines: DataFrame, receptions: DataFrame, ts: str,
                             single_match: bool = False, key: str = "visit_id",
                             row_id: str | None = None) -> DataFrame:
    """Repeat lines once per reception of their visit on the day of ``ts``; add ``reception_type``.

    With ``single_match`` a line is kept once even when several receptions
    fall on its day.
    """
    counts = same_day_counts(receptions.withColumnRenamed("visit_id", key), key, "received_at")
    out = join_same_day(lines, counts, key, F.col(ts), single_match=single_match, row_id=row_id)
    return out.withColumn("reception_type", F.when(F.col("same_day"), F.lit(L.SAME_DAY_RECEPTION))
                          .otherwise(F.lit(L.NO_SAME_DAY_RECEPTION))).drop("same_day")


def reception_days(receptions: DataFrame) -> DataFrame:
    """Per visit: its number of receptions on each day, as the map ``receptions``."""
    counts = same_day_counts(receptions, "visit_id", "received_at").filter(
        F.col("visit_id").isNotNull() & F.col("match_day").isNotNull())
    return counts.groupBy("visit_id").agg(
        F.map_from_entries(F.collect_list(F.struct("match_day", "matches"))).alias("receptions"))


def repeat_per_reception(lines: DataFrame, ts: str, single_match: bool = False) -> DataFrame:
    """Like :func:`with_same_day_receptions`, for lines that hold the ``receptions`` of their visit."""
    out = lines.withColumn("_matches", F.try_element_at("receptions", day(ts))).drop("receptions")
    if not single_match:
        out = out.withColumn("_repeat", F.explode(F.array_repeat(
            F.lit(True), F.coalesce(F.col("_matches"), F.lit(1)).cast("int")))).drop("_repeat")
    return out.withColumn("reception_type", F.when(F.col("_matches").isNotNull(), F.lit(L.SAME_DAY_RECEPTION))
                          .otherwise(F.lit(L.NO_SAME_DAY_RECEPTION))).drop("_matches")


def record_exclusions(records: DataFrame) -> DataFrame:
    """Per record: whether its lines are excluded (cancelled or excluded discharge type)."""
    excluded = (F.coalesce(F.col("status") == L.CANCELLED_RECORD_STATUS, F.lit(False))
                | F.coalesce(F.col("discharge_type") == L.EXCLUDED_DISCHARGE_TYPE, F.lit(False)))
    return records.groupBy("record_id").agg(F.max(excluded).alias("record_excluded"))


def with_record_facts(lines: DataFrame, source: DataFrame, records: DataFrame,
                      treatments: DataFrame | None = None) -> DataFrame:
    """Drop lines of excluded records (NULL codes and missing records pass).

    With ``treatments``, add the first treatment of the record as ``ft_*``
    columns.  ``lines`` come from ``source`` and are split by visit.
    """
    facts = [record_exclusions(records)]
    if treatments is not None:
        facts.append(first_treatment_columns(treatments))
    return (join_within_groups(lines, source, "visit_id", "record_id", *facts)
            .filter(~F.coalesce(F.col("record_excluded"), F.lit(False))).drop("record_excluded"))


def active_records(records: DataFrame) -> DataFrame:
    kept = exclude_code_keep_null(records, "status", L.CANCELLED_RECORD_STATUS)
    return (exclude_code_keep_null(kept, "discharge_type", L.EXCLUDED_DISCHARGE_TYPE)
            .select("record_id", "visit_id", "status", "discharge_type"))


def real_patient_visits(visits: DataFrame) -> DataFrame:
    """Visits whose patient name does not contain 'TEST' (case-sensitive; NULL names drop)."""
    return visits.filter(real_patient())


def non_test_service_lines(services: DataFrame, visits: DataFrame) -> DataFrame:
    v = real_patient_visits(visits).select("visit_id")
    return services.select("line_id", "visit_id").join(v, "visit_id", "inner").select("line_id", "visit_id")


def visit_revenue_totals(services: DataFrame) -> DataFrame:
    rev = F.col("total") - F.col("other_source")
    agg = services.groupBy("visit_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(rev).alias("_rev"), F.sum("insurer_pay").alias("_ins"))
    return agg.select("visit_id", "lines", F.col("_rev").cast("double").alias("revenue"),
                      F.col("_ins").cast("double").alias("insurer_pay"),
                      (F.col("_rev") - F.col("_ins")).cast("double").alias("non_insured_revenue"))

"""Revenue ledger: one row per service or medicine line admitted in a period.

Service lines are priced net of the receipt discount spread over them;
medicine lines of cashiered bills at price x quantity.  Each row names its
visit, places, staff, referrer and specialty, and the salesperson who owned
the referrer on the admission day.  Per-visit facts (specialty, first
treatment, same-day receptions) read all history, so the rows of a period do
not depend on how it is sliced.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from ..functions import labels as L
from ..functions.expressions import date_lit, day, decode
from ..operators import joins
from ..operators.joins import (bounded_broadcast, join_semi, join_valid_interval, join_within_groups,
                               left_join_skip_nulls)
from ..operators.projections import project_conform
from ..sources.tables import Tables
from . import codes, medicines, services, visits
from .treatments import treatment_first_attributes

_D, _S, _L, _I, _F = DateType(), StringType(), LongType(), IntegerType(), DoubleType()

LEDGER_SCHEMA = StructType([StructField(n, t, True) for n, t in [
    ("admission_date", _D), ("service_date", _D), ("discharge_date", _D), ("care_type", _S),
    ("category", _S), ("visit_payer", _S), ("reception_type", _S), ("visit_id", _L),
    ("patient_code", _S), ("patient_name", _S), ("birth_year", _I), ("sex", _S), ("phone", _S),
    ("address", _S), ("referrer_group", _S), ("referrer_name", _S), ("ordering_department", _S),
    ("ordering_room", _S), ("performing_department", _S), ("performing_room", _S),
    ("ordering_doctor_id", _L), ("ordering_doctor", _S), ("performer_id", _L), ("performer", _S),
    ("item_code", _S), ("item_name", _S), ("line_payer", _S), ("subgroup_code", _S),
    ("subgroup_name", _S), ("group_code", _S), ("revenue", _F), ("discount", _F), ("total", _F),
    ("insurer_pay", _F), ("copay", _F), ("patient_pay", _F), ("paid_state", _S), ("specialty", _S),
    ("discount_reason", _S), ("salesperson", _S)]])
LEDGER_COLUMNS = tuple(LEDGER_SCHEMA.fieldNames())
LINE_COLUMNS = ("line_id",) + LEDGER_COLUMNS[:-1] + ("referrer_code",)


LINE_SCHEMA = StructType([StructField("line_id", _L, True)] + list(LEDGER_SCHEMA.fields[:-1])
                         + [StructField("referrer_code", _S, True)])


def conform(df: DataFrame, schema_columns: tuple[str, ...]) -> DataFrame:
    """Select ``schema_columns`` in order with the ledger types (plus line_id, referrer_code)."""
    schema = LINE_SCHEMA if schema_columns == LINE_COLUMNS else LEDGER_SCHEMA
    return project_conform(df, schema)


def _is_open(period: tuple[_dt.date, _dt.date] | None) -> bool:
    return period is None or period == (_dt.date.min, _dt.date.max)


def admitted_visits(t: Tables, period: tuple[_dt.date, _dt.date]) -> DataFrame:
    """Ids of the visits admitted in the period, broadcast if they are few enough."""
    return know_admitted_visits(
        t, period, lambda: t.visits.filter(day("admitted_at").between(*map(date_lit, period))).select("visit_id"))


def know_admitted_visits(t: Tables, period: tuple[_dt.date, _dt.date], ids: Callable[[], DataFrame]) -> DataFrame:
    """Use ``ids`` as the visits admitted in the period, unless they are known already."""
    name = f"admitted {period[0]} {period[1]}"

    def build() -> DataFrame:
        found = ids()
        return bounded_broadcast(found, t.memo(f"number {name}", found.count))
    return t.memo(name, build)


def period_tables(t: Tables, period: tuple[_dt.date, _dt.date] | None) -> Tables:
    """The tables cut to the visits admitted in the period, with all the lines of these visits.

    Records and treatments are those that the remaining lines name, so facts
    per visit and per record are grouped from the period's rows only and come
    out as they would from all history.  Without bounds nothing is cut, nor
    where the visits are too many to broadcast: each cut would then move all
    lines, while the reports drop other visits' lines in joins they make anyway.
    Only the visits themselves are then cut, which moves nothing.
    """
    if _is_open(period):
        return t
    ids = admitted_visits(t, period)
    many = t.memo(f"number admitted {period[0]} {period[1]}", ids.count) > joins.BROADCAST_ROW_LIMIT
    if many:
        return t.replace(visits=t.visits.filter(day("admitted_at").between(*map(date_lit, period))))
    return tables_of_visits(t, ids)


def tables_of_visits(t: Tables, ids: DataFrame) -> Tables:
    """The tables cut to the visits named in ``ids``, with all their lines and what these lines name.

    Receipts are found by the lines, since a line may lack the visit that its receipt names.
    """
    lines = join_semi(t.services, ids, "visit_id")
    records = lines.select("record_id")
    return t.replace(visits=join_semi(t.visits, ids, "visit_id"), services=lines,
                     records=join_semi(t.records, records, "record_id"),
                     treatments=join_semi(t.treatments, records, "record_id"),
                     receptions=join_semi(t.receptions, ids, "visit_id"),
                     invoices=join_semi(t.invoices, lines.select("invoice_id"), "invoice_id"))


def specialty_flags(t: Tables) -> DataFrame:
    """Specialty flags per visit, from one grouped pass over all service lines of the visit."""
    return visits.ledger_specialty_flags(
        t.services.select("visit_id", "item_code", "subgroup_id", "room_id", "performing_room_id")
        .filter(F.col("visit_id").isNotNull()))


def visit_columns(t: Tables) -> DataFrame:
    """Columns of the visit that ledger rows take over, one row per visit."""
    return t.visits.select(
        "visit_id", "patient_code", "patient_name", "birth_year", "phone", "sex", "visit_type",
        "payer_type", "is_paid", "is_approved", "referrer_id",
        F.col("admitted_at").alias("v_admitted_at"),
        day("admitted_at").alias("v_admission_date"),
        visits.discharge_column().alias("v_discharge_date"),
        visits.address_ledger().alias("address"),
        visits.real_patient().alias("real_patient"))


def _specialty(name: str) -> Column:
    return visits.ledger_specialty_columns(F.col("v_admission_date"), F.col("visit_type"))[name]


def _referrer_columns(t: Tables, df: DataFrame, name_default: str, group_default: str) -> DataFrame:
    refs = codes.referrers(t).select("referrer_id", "referrer_code", F.col("referrer_name").alias("_rname"),
                                     F.col("group_name").alias("_gname"))
    return (df.join(refs, "referrer_id", "left")
            .withColumn("referrer_name", F.coalesce("_rname", F.lit(name_default)))
            .withColumn("referrer_group", F.coalesce("_gname", F.lit(group_default)))
            .drop("_rname", "_gname"))


def _admitted_in(period: tuple[_dt.date, _dt.date] | None) -> Column:
    if period is None:
        return F.lit(True)
    return F.col("v_admission_date").between(date_lit(period[0]), date_lit(period[1]))


def service_revenue_lines(t: Tables, treating_doctor: bool = False,
                          period: tuple[_dt.date, _dt.date] | None = None,
                          single_match: bool = False) -> DataFrame:
    """Valid service lines in ledger form, before any period filter.

    Lines with quantity 0 (or NULL), lines of cancelled or excluded records,
    and lines of test patients or unknown visits are dropped.  A line is
    repeated once per reception of its visit on the service day.

    With ``period``, only visits admitted in it are kept, and that filter
    meets lines, records and treatments before they are grouped or joined, so
    every shuffle of lines carries only the period's.
    """
    t = period_tables(t, period)
    lines = (t.services.filter((F.col("quantity") != 0) & F.col("visit_id").isNotNull())
             .withColumnRenamed("payer_type", "line_payer_type"))
    # Lines are shuffled once, by visit, before they take on the wide columns of the visit.
    s = services.with_record_facts(lines.repartition("visit_id"), lines, t.records, t.treatments)
    inv = services.valid_service_invoices(t.invoices).select(
        "invoice_id", F.col("amount").alias("inv_amount"), F.col("discount").alias("inv_discount"))
    s = join_within_groups(s, lines, "visit_id", "invoice_id", inv).withColumn("share", services.discount_share())
    v = visit_columns(t).filter(F.col("real_patient") & _admitted_in(period)).drop("referrer_id")
    for facts in (specialty_flags(t), services.reception_days(t.receptions)):
        v = v.join(facts, "visit_id", "left")
    s = services.repeat_per_reception(s.join(v, "visit_id", "inner"), "performed_at", single_match)
    s = _referrer_columns(t, s, L.WALK_IN, L.WALK_IN_UPPER)
    s = services.with_group_codes(t, s)
    s = services.with_staff_places(t, s, treating_doctor=treating_doctor)
    prorated = services.prorated_columns()
    out = s.select(
        "line_id",
        F.col("v_admission_date").alias("admission_date"),
        day("performed_at").alias("service_date"),
        F.col("v_discharge_date").alias("discharge_date"),
        visits.care_type(F.col("visit_type")).alias("care_type"),
        "category",
        visits.label_columns()["visit_payer"].alias("visit_payer"),
        "reception_type", "visit_id", "patient_code", "patient_name", "birth_year",
        visits.label_columns()["sex_ledger"].alias("sex"),
        "phone", "address", "referrer_group", "referrer_name",
        *services.STAFF_PLACE_COLUMNS,
        "item_code", "item_name",
        decode(F.col("line_payer_type"), {L.INSURED_LINE_PAYER: L.INSURED}, L.SELF_PAID).alias("line_payer"),
        "subgroup_code", "subgroup_name", "group_code",
        prorated["revenue"].alias("revenue"),
        F.col("other_source").alias("discount"),
        "total", "insurer_pay", "copay",
        prorated["patient_pay"].alias("patient_pay"),
        visits.label_columns()["paid_state"].alias("paid_state"),
        _specialty("service_specialty").alias("specialty"),
        "discount_reason", "referrer_code")
    return conform(out, LINE_COLUMNS)


def medicine_revenue_lines(t: Tables, period: tuple[_dt.date, _dt.date] | None = None,
                           single_match: bool = False) -> DataFrame:
    """Lines of cashiered medicine bills in ledger form, before any period filter.

    Retail bills (visit 0) have no visit: their visit key is NULL, which
    matches nothing and is spread over the tasks of the visit and reception
    joins.  With ``period``, retail
    bills are filtered on their bill day and visit bills on the admission day
    before the line joins.
    """
    retail = medicines.is_retail()
    bills = medicines.cashiered_medicine_bills(t.medicine_bills).withColumn("_visit",
                                                                            F.when(~retail, F.col("visit_id")))
    treatments, receptions = t.treatments, t.receptions
    if not _is_open(period):
        billed = day("billed_at").between(date_lit(period[0]), date_lit(period[1]))
        admitted = admitted_visits(t, period).select(F.col("visit_id").alias("_visit"),
                                                     F.col("visit_id").isNotNull().alias("_admitted"))
        bills = (left_join_skip_nulls(bills, admitted, "_visit", "bill_id")
                 .filter(F.when(retail, billed).otherwise(F.col("_admitted"))).drop("_admitted"))
        records = join_semi(treatments, bills.select("treatment_id"), "treatment_id").select("record_id")
        treatments = join_semi(treatments, records, "record_id")
        receptions = join_semi(receptions, bills.select("visit_id"), "visit_id")
    first = treatment_first_attributes(treatments).select(
        "treatment_id", F.col("room_id").alias("ft_room_id"),
        F.col("department_id").alias("ft_department_id"),
        F.col("performing_room_id"), F.col("performing_department_id"),
        F.col("performer_id").alias("ft_performer_id"), F.col("assistant_id").alias("ft_assistant_id"))
    # Bills, fewer than their lines, meet everything else first and the wide columns of the visit last.
    m = left_join_skip_nulls(bills, first, "treatment_id", "bill_id")
    m = services.with_same_day_receptions(m, receptions, "cashiered_at", single_match, "_visit", "bill_id")
    cut = period_tables(t, period)
    for facts in (specialty_flags(cut), visit_columns(cut)):
        m = left_join_skip_nulls(m, facts.withColumnRenamed("visit_id", "_visit"), "_visit", "bill_id")
    lines = t.medicines.select("line_id", "bill_id", "item_code", "item_name",
                               medicines.line_amount().alias("amount"))
    m = lines.join(m, "bill_id", "inner")
    m = m.withColumn("reception_type", F.when(retail, F.lit(L.RETAIL_MEDICINE)).otherwise(F.col("reception_type")))

    m = _referrer_columns(t, m, L.WALK_IN, L.WALK_IN)
    m = services.with_staff_places(t, m.withColumn("performer_id", F.col("ft_performer_id")))
    dates = medicines.ledger_bill_dates("v_admitted_at")
    # Retail sales have no visits row; their specialty falls through the
    # flag order to the default, like any visit without flags.
    specialty = _specialty("medicine_specialty")
    out = m.select(
        "line_id",
        dates["admission_date"].alias("admission_date"),
        dates["service_date"].alias("service_date"),
        dates["discharge_date"].alias("discharge_date"),
        F.when((F.col("visit_type") == 1) | retail, F.lit(L.OUTPATIENT))
        .otherwise(F.lit(L.INPATIENT)).alias("care_type"),
        F.lit(L.MEDICINE).alias("category"),
        visits.label_columns()["visit_payer"].alias("visit_payer"),
        "reception_type",
        F.col("_visit").alias("visit_id"),
        "patient_code", "patient_name", "birth_year",
        visits.label_columns()["sex_ledger"].alias("sex"),
        "phone", F.coalesce("address", F.lit("")).alias("address"),
        "referrer_group", "referrer_name",
        *services.STAFF_PLACE_COLUMNS,
        "item_code", "item_name",
        F.lit(L.SELF_PAID).alias("line_payer"),
        F.lit(L.MEDICINE).alias("subgroup_code"), F.lit(L.MEDICINE).alias("subgroup_name"),
        F.lit(L.MEDICINE).alias("group_code"),
        F.col("amount").alias("revenue"), F.lit(0.0).alias("discount"), F.col("amount").alias("total"),
        F.lit(0.0).alias("insurer_pay"), F.lit(0.0).alias("copay"), F.col("amount").alias("patient_pay"),
        visits.label_columns()["approved_state"].alias("paid_state"),
        specialty.alias("specialty"),
        F.lit(None).cast("string").alias("discount_reason"),
        "referrer_code")
    return conform(out, LINE_COLUMNS)


def owners(t: Tables) -> DataFrame:
    """Hand-kept referrer ownership ranges; a fixed-size list, broadcast once measured."""
    return bounded_broadcast(t.referrer_owners.select("referrer_code", "group_name", "salesperson",
                                                      "valid_from", "valid_to"),
                             t.dimension_rows["referrer_owners"])


def with_salesperson(t: Tables, lines: DataFrame, open_end: _dt.date | None = None,
                     group_col: str = "referrer_group") -> DataFrame:
    """Attach every owner whose range covers the admission day (k owners, k copies)."""
    return join_valid_interval(
        lines, owners(t), [("referrer_code", "referrer_code"), (group_col, "group_name")],
        at=F.col("admission_date"), start="valid_from", end="valid_to", open_end=open_end,
        dim_columns=("salesperson",), last_day=last_day_of_long_list(t))


def last_day_of_long_list(t: Tables) -> _dt.date | None:
    """The last admission or bill day where the ownership list is too long to be broadcast, else None."""
    if t.dimension_rows["referrer_owners"] <= joins.BROADCAST_ROW_LIMIT:
        return None
    days = t.visits.agg(F.max(day("admitted_at"))).union(t.medicine_bills.agg(F.max(day("billed_at"))))
    return max((r[0] for r in days.collect() if r[0]), default=_dt.date.min)


def ledger_lines(t: Tables, treating_doctor: bool = False,
                 period: tuple[_dt.date, _dt.date] | None = None, single_match: bool = False) -> DataFrame:
    svc = service_revenue_lines(t, treating_doctor, period, single_match)
    med = medicine_revenue_lines(t, period, single_match)
    if single_match:
        svc, med = svc.withColumn("_source", F.lit("service")), med.withColumn("_source", F.lit("medicine"))
    return svc.unionByName(med)


def _one_owner(lines: DataFrame) -> DataFrame:
    """Keep one owner per line: the range that started last, then the first salesperson by name."""
    w = Window.partitionBy("_source", "line_id").orderBy(
        F.col("_owner_from").desc_nulls_last(), F.col("salesperson").asc_nulls_last())
    return lines.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def revenue_ledger(t: Tables, start: _dt.date, end: _dt.date, treating_doctor: bool = False,
                   single_match: bool = False) -> DataFrame:
    """The 40-column revenue ledger of lines admitted in [start, end].

    By default a line repeats once per same-day reception of its visit and
    once per owner whose range covers its admission day, as the sales sheets
    count it.  ``single_match`` keeps each line once: one reception match and
    the owner whose range started last.
    """
    lines = ledger_lines(t, treating_doctor, (start, end), single_match).filter(
        F.col("admission_date").between(date_lit(start), date_lit(end)))
    if not single_match:
        return conform(with_salesperson(t, lines, open_end=end), LEDGER_COLUMNS)
    owned = join_valid_interval(
        lines, owners(t).withColumn("_owner_from", F.col("valid_from")),
        [("referrer_code", "referrer_code"), ("referrer_group", "group_name")],
        at=F.col("admission_date"), start="valid_from", end="valid_to", open_end=end,
        dim_columns=("salesperson", "_owner_from"), last_day=last_day_of_long_list(t))
    return conform(_one_owner(owned), LEDGER_COLUMNS)


def revenue_ledger_treating_doctor(t: Tables, start: _dt.date, end: _dt.date) -> DataFrame:
    """Ledger variant naming the first treatment's performer on service lines."""
    return revenue_ledger(t, start, end, treating_doctor=True)

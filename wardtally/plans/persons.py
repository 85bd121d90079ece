"""Persons behind the visits: registrations of one patient under several numbers are put together."""

from __future__ import annotations

import datetime as _dt
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.joins import join_semi
from ..session import checkpoint_dir
from ..sources.tables import Tables
from . import followup


def _accented() -> dict[str, str]:
    """Lower-case Latin letters that are written as one character with their marks, and the plain letters."""
    letters = {"đ": "d"}
    for c in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]):
        base = unicodedata.normalize("NFD", c)
        if c == c.lower() and len(base) > 1 and all(map(unicodedata.combining, base[1:])):
            letters[c] = base[0]
    return letters


ACCENTED = _accented()


def plain_name(name: str) -> Column:
    """A name without case, accents and white space; NULL if nothing is left."""
    lowered = F.regexp_replace(F.lower(name), r"[\s\p{Z}\x1c-\x1f\x85\p{M}]", "")
    return F.nullif(F.translate(lowered, "".join(ACCENTED), "".join(ACCENTED.values())), F.lit(""))


def plain_phone(phone: str) -> Column:
    """The digits of a phone number without country code and leading zeros; NULL if none is left."""
    return F.nullif(F.regexp_replace(F.regexp_replace(phone, "[^0-9]", ""), "^(84)?0*", ""), F.lit(""))


def _similar_names(people: DataFrame) -> DataFrame:
    """(a, b): identities ``who`` and what they share with others whose names differ by one character at most.

    People are only compared within the same phone and birth year, and there
    through what is left of a name without one character.  Two names that
    leave the same at the same place differ in that character; a name that is
    what another one leaves lacks it.  No two names are ever paired.
    """
    spelt = people.filter("phone IS NOT NULL AND birth_year IS NOT NULL AND name IS NOT NULL").distinct()
    block = ["phone", "birth_year"]
    shorter = spelt.select(*block, "who", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.length("name")), lambda i: F.concat(F.substring("name", 1, i - 1), F.substring("name", i + 1, F.length("name"))))))
    replaced = shorter.select("who", F.to_json(F.struct(F.lit("at").alias("kind"), *block, "pos", "col")).alias("shared"))
    several = replaced.groupBy("shared").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    names = spelt.select(*block, F.col("name").alias("col"), F.col("who").alias("other"))
    lacking = shorter.join(names, [*block, "col"]).select("who", "other")
    return join_semi(replaced, several, "shared").select("who", "shared").union(lacking).toDF("a", "b")


def person_of_visits(visits: DataFrame) -> DataFrame:
    """``visit_id`` and ``person``, the same text for all visits of a person.

    Visits belong together if they share the patient id, or phone, birth year
    and a name that differs by at most one character; and so do all that are
    linked through others.
    """
    v = visits.select("visit_id", "patient_id", "birth_year", plain_phone("phone").alias("phone"), plain_name("patient_name").alias("name"))
    v = v.withColumn("who", F.to_json(F.struct("phone", "birth_year", "name")))
    visit = F.concat(F.lit("visit "), "visit_id")
    known = v.filter("phone IS NOT NULL AND birth_year IS NOT NULL AND name IS NOT NULL")
    links = (v.select(visit, F.coalesce(F.concat(F.lit("patient "), "patient_id"), visit))
             .union(known.select(visit, "who")).union(_similar_names(v.select("phone", "birth_year", "name", "who"))))
    return (v.select("visit_id", visit.alias("node")).join(connected_components(links), "node")
            .select("visit_id", F.col("component").alias("person")))


def followup_calls_by_person(t: Tables, start: _dt.date, end: _dt.date) -> DataFrame:
    """The follow-up list with one row per person to call, whatever their visits and registrations."""
    checkpoint_dir(t.spark)
    calls = followup.followup_list(t, start, end).select("visit_id", "visit_date", "appointment_date").checkpoint()
    listed = join_semi(t.visits, calls, "visit_id")
    rows = (calls.join(person_of_visits(listed), "visit_id")
            .join(listed.select("visit_id", "patient_id", plain_phone("phone").alias("phone")), "visit_id"))

    def values(column: str) -> Column:
        return F.array_sort(F.collect_set(column))

    return rows.groupBy("person").agg(
        F.min("visit_id").alias("first_visit_id"), values("visit_id").alias("visit_ids"), values("patient_id").alias("patient_ids"),
        F.transform(values("phone"), lambda p: F.concat(F.lit("0"), p)).alias("phones"),
        values("appointment_date").alias("appointment_dates"), F.max("visit_date").alias("last_visit")).drop("person")

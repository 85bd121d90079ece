"""Persons on the follow-up list, medicines dispensed together, commission statement, long ownership lists."""

import datetime as dt
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from wardtally.operators.components import connected_components
from wardtally.operators.joins import join_valid_interval
from wardtally.plans import analytics, building_blocks_sql, followup, ledger, ledger_sql, medicines, persons

from .compare import assert_same_rows
from .fixtures import make_tables, ts, visit

ALL = (dt.date.min, dt.date.max)


def _find(parent, x):
    while parent[x] != x:
        x = parent[x]
    return x


def test_components_of_long_and_crowded_links(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(200, 200), (7, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)} | {200: 200}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def _plain(name):
    kept = "".join(c for c in unicodedata.normalize("NFD", (name or "").lower()) if not unicodedata.combining(c))
    return re.sub(r"\s", "", kept.replace("đ", "d"))


def _one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force_persons(visits):
    parent = {v.visit_id: v.visit_id for v in visits}
    facts = [(v, re.sub("^(84)?0*", "", re.sub("[^0-9]", "", v.phone or "")), _plain(v.patient_name)) for v in visits]
    for (a, phone, name), (b, phone2, name2) in combinations(facts, 2):
        alike = phone and phone == phone2 and a.birth_year is not None and a.birth_year == b.birth_year and name and name2
        if (a.patient_id is not None and a.patient_id == b.patient_id) or (alike and _one_apart(name, name2)):
            parent[_find(parent, a.visit_id)] = _find(parent, b.visit_id)
    groups = defaultdict(set)
    for v in parent:
        groups[_find(parent, v)].add(v)
    return set(map(frozenset, groups.values()))


# Made-up names and phones: (patient, name, phone, birth year).
PEOPLE = [(1, "NGUYỄN VĂN ĐẠT", "0901 234", 1980), (2, "nguyen van dat", "+84 901234", 1980), (3, "Nguyễn Văn Đạ", "84901234", 1980),
          (4, "Nguyễn Văn Đ", "0901234", 1980), (5, "Nguyễn Văn Đạt", "0901234", 1981), (6, "Nguyễn Văn Tạt", "0901234", 1980),
          (7, "Nguyễn Văn Adt", "0901234", 1980), (8, None, "0901234", 1980), (9, " ", "0901234", 1980), (10, "Trần A", "", 1980),
          (11, "Trần A", "0", 1980), (12, "Trần A", None, 1980), (13, "Lê B", "0999", None), (14, "Lê B", "0999", None), (1, "Khác", "0777", 2000),
          (15, "Khac", "777", 2000), (16, "ab", "0555", 1990), (17, "ba", "0555", 1990), (18, "acb", "0555", 1991), (19, "abc", "0555", 1991)]


def test_persons_equal_brute_force(spark, tables):
    made_up = make_tables(spark, visits=[visit(i, patient_id=p, patient_name=n, phone=f, birth_year=y)
                                         for i, (p, n, f, y) in enumerate(PEOPLE, 1)]).visits
    for v in (made_up, tables.visits.filter("visit_id % 2 = 0")):
        groups = defaultdict(set)
        for r in persons.person_of_visits(v).collect():
            groups[r.person].add(r.visit_id)
        assert set(map(frozenset, groups.values())) == brute_force_persons(v.collect())


def test_each_visit_to_call_is_in_one_row(tables):
    period = (dt.date(2025, 3, 1), dt.date(2025, 3, 31))
    rows = persons.followup_calls_by_person(tables, *period).collect()
    listed = {r.visit_id for r in followup.followup_list(tables, *period).collect()}
    assert Counter(i for r in rows for i in r.visit_ids) == Counter(listed)
    for r in rows:
        assert r.first_visit_id == min(r.visit_ids) and r.visit_ids == sorted(r.visit_ids)
        assert all(re.fullmatch("0[1-9][0-9]*", p) for p in r.phones)


@pytest.mark.parametrize("support, confidence", [(0.004, 0.05), (0.02, 0.0)])
def test_item_rules_equal_counts(tables, support, confidence):
    bills = medicines.cashiered_medicine_bills(tables.medicine_bills).select("bill_id")
    held = defaultdict(set)
    for r in tables.medicines.filter("quantity > 0").join(bills, "bill_id", "left_semi").collect():
        held[r.bill_id].add(r.item_id)
    n = len(held)
    counts, size = {}, 1
    while True:
        found = Counter(c for items in held.values() for c in combinations(sorted(items), size)
                        if size < 3 or all(s in counts for s in combinations(c, size - 1)))
        found = {c: k for c, k in found.items() if k >= support * n}
        if not found:
            break
        counts |= found
        size += 1
    expected = {}
    for whole, k in counts.items():
        for item in whole if len(whole) > 1 else ():
            items = tuple(i for i in whole if i != item)
            if k / counts[items] >= confidence:
                expected[items, item] = (k, round(k / counts[items], 9), round(k / counts[items] / (counts[item,] / n), 9))
    got = analytics.medicines_dispensed_together(tables, support, confidence).collect()
    assert {(tuple(r["items"]), r.further_item): (r.bills, round(r.confidence, 9), round(r.lift, 9)) for r in got} == expected
    assert expected and len(got) == len(expected)


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_commission_statement_matches_sql(request, which):
    t, con = request.getfixturevalue(which), request.getfixturevalue("duck" if which == "tables" else "odd_duck")
    sql = ledger_sql.render(building_blocks_sql.COMMISSION_STATEMENT_SQL, start=dt.date(2025, 1, 1), end=dt.date(2025, 6, 30))
    assert assert_same_rows(analytics.commission_statement(t, dt.date(2025, 1, 1), dt.date(2025, 6, 30)), con.sql(sql)) > 1


def test_long_ownership_lists_join_by_stretches(spark, odd_tables):
    lines = odd_tables.visits.select("visit_id", F.to_date("admitted_at").alias("on"), F.concat(F.lit("NGT"), F.lpad(
        (F.col("referrer_id") - 5000).cast("string"), 5, "0")).alias("code"))
    last = lines.agg(F.max("on")).first()[0]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for open_end in (None, dt.date(2025, 6, 30)):
            plain, binned = (join_valid_interval(lines, odd_tables.referrer_owners, [("code", "referrer_code")], at="on", start="valid_from",
                                                 end="valid_to", open_end=open_end, dim_columns=("salesperson",), last_day=day)
                             for day in (None, last))
            assert binned.columns == plain.columns
            rows = Counter(map(tuple, binned.collect()))
            assert rows == Counter(map(tuple, plain.collect())) and any(r[-1] for r in rows)
            keys = re.search(r"SortMergeJoin \[([^\]]*)\]", binned._jdf.queryExecution().executedPlan().toString())[1]
            assert "_stretch" in keys
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)

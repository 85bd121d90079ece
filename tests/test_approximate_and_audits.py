from collections import Counter, defaultdict

from pyspark.sql import functions as F

from wardtally.plans import approximate, audits


def test_distinct_patients_within_five_percent(tables):
    est = {(r.month, r.referrer_group): r.patients_estimate
           for r in approximate.approx_distinct_patients_by_month(tables).collect()}
    from wardtally.plans import visits
    exact = (visits.with_referrer(tables, tables.visits)
             .groupBy(F.trunc(F.to_date("admitted_at"), "month").alias("month"), "referrer_group")
             .agg(F.countDistinct("patient_id").alias("n")).collect())
    assert len(exact) == len(est)
    for r in exact:
        assert abs(est[(r.month, r.referrer_group)] - r.n) <= 0.05 * r.n


def test_quantiles_within_one_percent_of_rank(tables):
    out = approximate.approx_line_revenue_quantiles(tables).collect()
    from wardtally.plans import services
    s = services.with_group_codes(tables, tables.services.filter(F.col("quantity") != 0).select(
        "group_id", "subgroup_id", (F.col("total") - F.col("other_source")).cast("double").alias("rev"))
    ).filter(F.col("rev").isNotNull())
    values = defaultdict(list)
    for r in s.select("subgroup_code", "rev").collect():
        values[r.subgroup_code].append(r.rev)
    for r in out:
        vals = sorted(values[r.subgroup_code])
        n = len(vals)
        assert r.lines == n
        for q, got in ((0.5, r.median), (0.9, r.p90)):
            ranks = [i for i, v in enumerate(vals) if v == got]
            assert ranks, (r.subgroup_code, got)
            assert min(abs(i - q * n) for i in ranks) <= max(1.0, 0.01 * n) + 1


def test_top_referrers_bounds(tables):
    rows = {r.referrer_id: r.lines_estimate for r in approximate.approx_top_referrers(tables.services).collect()}
    counts = Counter(r.referrer_id for r in tables.services.select("referrer_id").collect() if r.referrer_id is not None)
    n = sum(counts.values())
    for ref, c in counts.items():
        if c >= 0.011 * n:
            assert ref in rows
        if c < 0.009 * n:
            assert ref not in rows
        if ref in rows:
            assert abs(rows[ref] - c) <= 0.001 * n


def test_owner_overlap_audit_brute_force(odd_tables):
    owners = odd_tables.referrer_owners.collect()
    by_key = defaultdict(list)
    for r in owners:
        by_key[(r.referrer_code, r.group_name)].append(tuple(r))
    expected = {}
    far = __import__("datetime").date(9999, 12, 31)
    for key, rows in by_key.items():
        distinct = list(set(rows))
        over = 0
        for a in distinct:
            if any(b != a and b[4] <= (a[5] or far) and a[4] <= (b[5] or far) for b in distinct):
                over += 1
        if len(rows) != len(distinct) or over:
            expected[key] = (len(rows), len(distinct), over)
    got = {(r.referrer_code, r.group_name): (r.rows, r.distinct_rows, r.overlapping)
           for r in audits.owner_interval_overlap_audit(odd_tables.referrer_owners).collect()}
    assert got == expected


def test_key_audit_counts(odd_tables):
    got = {r.table_name: r for r in audits.source_key_audit(odd_tables).collect()}
    rec = odd_tables.receptions.collect()
    assert got["receptions"].rows == len(rec)
    assert got["receptions"].repeated_rows == len(rec) - len(set(map(tuple, rec)))
    ids = [r.reception_id for r in rec if r.reception_id is not None]
    assert got["receptions"].repeated_keys == len(ids) - len(set(ids))


def test_owner_gaps_brute_force(odd_tables):
    import datetime as dt
    far = dt.date(9999, 12, 31)
    ranges = defaultdict(set)
    for r in odd_tables.referrer_owners.collect():
        if r.referrer_code is not None:
            ranges[(r.referrer_code, r.group_name)].add((r.valid_from, r.valid_to or far))
    expected = set()
    for key, rs in ranges.items():
        rs = sorted(rs)
        covered = rs[0][1]
        for start, end in rs[1:]:
            if covered < far and start > covered + dt.timedelta(days=1):
                expected.add((*key, covered + dt.timedelta(days=1), start - dt.timedelta(days=1),
                              (start - covered).days - 1))
            covered = max(covered, end)
    got = {tuple(r) for r in audits.referrer_owner_gaps(odd_tables.referrer_owners).collect()}
    assert got == expected

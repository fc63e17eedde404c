"""Properties of the jobs on the given tables, and reports checked against brute force."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rosterflow import jobs
from rosterflow.operators import versions
from rosterflow.plans import core, reports
from rosterflow.sources.raw import read_report_tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def staged(spark, folder):
    return core.Staged.read(spark, folder)


@pytest.fixture(scope="module")
def enrollment_rows(staged):
    return core.enrollment(staged).collect()


@pytest.fixture(scope="module")
def attribution_rows(staged):
    return core.provider_attribution(staged).collect()


def test_unpivot_gives_twelve_rows_per_roster_row(spark, folder, staged):
    assert jobs.unpivot_months(spark, folder).count() == 12 * staged.roster.count()


def test_current_unique_and_outputs_share_keys(staged, enrollment_rows, attribution_rows):
    current = core.current_assignment(staged)
    assert current.count() == current.select("bene_mbi_id", "enroll_month").distinct().count()
    e = {(r.current_bene_mbi_id, r.bene_member_month) for r in enrollment_rows}
    a = {(r.person_id, r.year_month) for r in attribution_rows}
    assert len(e) == len(enrollment_rows) and e == a


def test_current_equals_authoritative_rows_of_full_history(staged):
    history = core.assignment_history(staged)
    first = versions.authoritative(history.where("row_number = 1"),
                                   versions.best_priority_per_month(history))
    current = core.current_assignment(staged)
    assert first.select(*current.columns).exceptAll(current).count() == 0
    assert current.exceptAll(first.select(*current.columns)).count() == 0


def test_input_order_and_partitioning_change_nothing(spark, folder, staged):
    raw = {k: v.repartition(5).orderBy(F.rand(7))
           for k, v in read_report_tables(spark, folder).items()}
    shuffled = core.Staged.from_raw(spark, raw, partitions=3)
    a, b = core.enrollment(staged), core.enrollment(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_enrollment_spans_cover_each_month_once(enrollment_rows, spark, staged):
    spans = reports.enrollment_spans(core.enrollment(staged)).collect()
    by_bene = defaultdict(set)
    for r in enrollment_rows:
        by_bene[r.current_bene_mbi_id].add(r.enrollment_start_date.year * 12 + r.enrollment_start_date.month)
    expected = set()
    for bene, ms in by_bene.items():
        ms = sorted(ms)
        start = prev = ms[0]
        for m in ms[1:] + [None]:
            if m is not None and m == prev + 1:
                prev = m
                continue
            expected.add((bene, start, prev - start + 1))
            if m is not None:
                start = prev = m
    got = {(r.current_bene_mbi_id, r.span_start.year * 12 + r.span_start.month, r.months)
           for r in spans}
    assert got == expected
    assert sum(r.months for r in spans) == len(enrollment_rows)


def test_attribution_changes_brute_force(attribution_rows, staged):
    got = {(r.person_id, r.year_month): (r.previous_practice, r.practice)
           for r in reports.attribution_changes(core.provider_attribution(staged)).collect()}
    by_person = defaultdict(list)
    for r in attribution_rows:
        by_person[r.person_id].append((r.year_month, r.payer_attributed_provider_practice))
    expected = {}
    for p, rows in by_person.items():
        rows.sort()
        for (m0, p0), (m1, p1) in zip(rows, rows[1:]):
            if p0 != p1:
                expected[(p, m1)] = (p0, p1)
    assert got == expected


def test_hcc_prevalence_brute_force(enrollment_rows, staged):
    got = {(r.bene_member_month, r.hcc_number): r.members
           for r in reports.hcc_prevalence(core.enrollment(staged)).collect()}
    expected = defaultdict(int)
    month_set = {r.bene_member_month for r in enrollment_rows}
    for m in month_set:
        for i in range(1, 121):
            expected[(m, i)] = 0
    for r in enrollment_rows:
        for i, v in enumerate(r.hcc_flags, start=1):
            if v == 1:
                expected[(r.bene_member_month, i)] += 1
    assert got == dict(expected)


def test_age_sex_bands_brute_force(enrollment_rows, staged):
    got = {(r.bene_member_month, r.bene_sex_cd, r.age_band): r.members
           for r in reports.member_months_by_age_sex(core.enrollment(staged)).collect()}
    expected = defaultdict(int)
    for r in enrollment_rows:
        b, d = r.bene_birth_date, r.enrollment_start_date
        if b is None or b > d:
            band = "unknown"
        else:
            age = d.year - b.year - ((d.month, d.day) < (b.month, b.day))
            band = "0-64" if age < 65 else "65-74" if age < 75 else "75-84" if age < 85 else "85+"
        expected[(r.bene_member_month, r.bene_sex_cd, band)] += 1
    assert got == dict(expected)


def test_approximate_reports_within_bounds(attribution_rows, staged):
    exact = defaultdict(set)
    for r in attribution_rows:
        exact[r.year_month].add(r.person_id)
    for r in reports.approx_members_per_month(core.enrolled_months(staged)).collect():
        n = len(exact[r.year_month])
        assert abs(r.approx_members - n) <= 0.05 * n

    counts = defaultdict(int)
    for r in attribution_rows:
        if r.payer_attributed_provider_practice is not None:
            counts[r.payer_attributed_provider_practice] += 1
    total = sum(counts.values())
    heavy = {r.master_id: r.approx_member_months
             for r in reports.heavy_practices(core.provider_attribution(staged)).collect()}
    for practice, n in counts.items():
        if n >= 0.01 * total:
            assert practice in heavy
        if n < 0.009 * total:
            assert practice not in heavy
    for practice, est in heavy.items():
        assert abs(est - counts[practice]) <= 0.001 * total


def test_quantiles_within_rank_error(staged):
    current = core.current_assignment(staged, with_sides=False)
    scores = defaultdict(list)
    for r in reports.own_month_scores(current).collect():
        if r.own_score is not None:
            scores[r.enroll_month].append(r.own_score)
    for r in reports.approx_risk_score_quantiles(current).collect():
        values = sorted(scores[r.enroll_month])
        if not values:
            assert r.p50 is None and r.p90 is None
            continue
        n = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_top_practices_brute_force(attribution_rows, staged):
    counts = defaultdict(int)
    for r in attribution_rows:
        if r.payer_attributed_provider_practice is not None:
            counts[r.payer_attributed_provider_practice] += 1
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = reports.top_practices_by_member_months(core.provider_attribution(staged)).orderBy("rank").collect()
    assert [(r.master_id, r.member_months) for r in got] == expected
    assert [r.rank for r in got] == list(range(1, len(got) + 1))


def test_change_between_years(spark, folder):
    before = jobs.enrollment_as_of_year(spark, folder).collect()
    after = jobs.enrollment(spark, folder).collect()
    b = {(r.current_bene_mbi_id, r.enrollment_start_date): r.file_name for r in before}
    a = {(r.current_bene_mbi_id, r.enrollment_start_date): r.file_name for r in after}
    expected = {}
    for k in set(a) | set(b):
        if k not in b:
            expected[k] = ("added", None, a[k])
        elif k not in a:
            expected[k] = ("removed", b[k], None)
        elif a[k] != b[k]:
            expected[k] = ("resourced", b[k], a[k])
    got = {(r.current_bene_mbi_id, r.enrollment_start_date): (r.change, r.before_file, r.after_file)
           for r in jobs.enrollment_change_between_years(spark, folder).collect()}
    assert got == expected


def test_history_with_counted_copies_equals_plain_ranking(spark, folder, staged):
    plain = core.assignment_history(core.Staged.read(spark, folder, co_partition=False))
    counted = core.assignment_history(staged)
    assert counted.exceptAll(plain).count() == 0 and plain.exceptAll(counted).count() == 0


def test_attribution_stability_brute_force(attribution_rows, staged):
    practice_of = {(r.person_id, r.year_month): r.payer_attributed_provider_practice
                   for r in attribution_rows}
    expected = defaultdict(lambda: [0, 0])
    for (person, ym), practice in practice_of.items():
        if practice is None:
            continue
        y, m = int(ym[:4]), int(ym[4:])
        nxt = f"{y + (m == 12):04d}{(m % 12) + 1:02d}"
        cell = expected[(practice, ym)]
        cell[0] += 1
        cell[1] += practice_of.get((person, nxt)) == practice
    got = {(r.master_id, r.year_month): [r.members, r.retained]
           for r in reports.attribution_stability(core.provider_attribution(staged)).collect()}
    assert got == {k: v for k, v in expected.items()}

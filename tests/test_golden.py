"""Precedence rules on a hand-made scenario (see tests/golden.py)."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from rosterflow.plans import core
from tests import golden


def months(first: tuple[int, int], last: tuple[int, int]) -> list[dt.date]:
    y, m = first
    out = []
    while (y, m) <= last:
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


@pytest.fixture(scope="module")
def staged(spark):
    return core.Staged.from_raw(spark, golden.frames(spark, golden.scenario_rows()))


def test_history_counts_include_fanout(staged):
    per_bene = Counter(r.bene_mbi_id for r in core.assignment_history(staged).collect())
    assert per_bene == {"A": 24, "B": 12, "C": 24, "D": 12, "E": 24, "F": 24, "G": 12, "H": 384}


def test_current_and_enrolled_months(staged):
    current = core.current_assignment(staged).collect()
    assert len(current) == 78
    assert len({(r.bene_mbi_id, r.enroll_month) for r in current}) == 78
    enrolled = {}
    for r in core.enrollment(staged).collect():
        enrolled.setdefault(r.current_bene_mbi_id, {})[r.enrollment_start_date] = r.file_name
    f = golden.file_name
    assert enrolled["A"] == {**{m: f(2, "alr_roster") for m in months((2023, 4), (2023, 6))},
                             **{m: f(3, "alr_roster") for m in months((2023, 7), (2024, 6))}}
    assert enrolled["B"] == {m: f(2, "alr_roster") for m in months((2023, 4), (2023, 6))}
    assert enrolled["C"] == {m: f(4, "alr_roster") for m in months((2023, 9), (2024, 6))}
    assert enrolled["D"] == {m: f(3, "alr_roster") for m in months((2023, 7), (2024, 6))}
    assert enrolled["E"] == {**{m: f(2, "alr_roster") for m in months((2023, 4), (2023, 6))},
                             **{m: f(5, "alr_roster") for m in months((2024, 4), (2024, 9))}}
    assert enrolled["F"] == {**{m: f(3, "alr_roster") for m in months((2023, 7), (2024, 6))},
                             **{m: f(5, "alr_roster") for m in months((2024, 7), (2024, 9))}}
    assert "G" not in enrolled
    assert enrolled["H"] == {m: f(4, "alr_roster") for m in months((2023, 7), (2024, 6))}
    assert sum(len(v) for v in enrolled.values()) == 76


def test_attribution(staged):
    rows = core.provider_attribution(staged).collect()
    assert len(rows) == 76
    by = {(r.person_id, r.year_month): (r.payer_attributed_provider_practice,
                                        r.payer_attributed_provider) for r in rows}
    assert by[("A", "202308")] == ("011", "N2")
    assert by[("A", "202304")] == (None, None)
    assert by[("D", "202308")] == ("011", None)
    assert by[("F", "202308")] == (None, None)
    assert by[("H", "202308")] == ("011", "N2")
    assert all(r.payer == r.plan == r.data_source == "medicare" for r in rows)
    assert all(r.last_run is None and r.custom_attributed_provider is None for r in rows)


def test_latest_turnover_reasons_on_every_row(staged):
    b_rows = [r for r in core.assignment_history(staged).collect() if r.bene_mbi_id == "B"]
    assert {tuple(r.turnover_reasons) for r in b_rows} == {(0, 0, 1, 0, 0, 0)}


def test_earliest_performance_year_wins(spark):
    rows = {"alr_roster": [golden.roster_row("Q", 3), golden.roster_row("Q", 8)]}
    staged = core.Staged.from_raw(spark, golden.frames(spark, rows))
    got = {r.enrollment_start_date: r.file_name for r in core.enrollment(staged).collect()}
    assert len(got) == 18
    assert got[dt.date(2024, 1, 1)] == golden.file_name(3, "alr_roster")
    assert got[dt.date(2024, 12, 1)] == golden.file_name(8, "alr_roster")


def test_current_equals_first_authoritative_history_rows(spark):
    from rosterflow.operators import versions

    # H is listed twice in one file with different values, and has repeated side rows.
    rows = golden.scenario_rows()
    rows["alr_roster"] += [golden.roster_row("H", 4) | {"geo_ssa_cnty_cd_name": c} for c in ("Other", "Third")]
    staged = core.Staged.from_raw(spark, golden.frames(spark, rows))
    history = core.assignment_history(staged)
    best = versions.best_priority_per_month(history)
    first = versions.authoritative(history.where("row_number = 1"), best)
    current = core.current_assignment(staged)
    assert first.select(*current.columns).exceptAll(current).count() == 0
    assert current.exceptAll(first.select(*current.columns)).count() == 0


def test_many_copies_of_one_row_keep_consecutive_numbers(spark):
    from pyspark.sql import functions as F

    # One made-up roster row loaded 25 000 times over, more than one expansion chunk.
    copies = 25_000
    raw = golden.frames(spark, {"alr_roster": [golden.roster_row("Z", 3)]})
    raw["alr_roster"] = raw["alr_roster"].withColumn(
        "_k", F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop("_k")
    staged = core.Staged.from_raw(spark, raw)
    history = core.assignment_history(staged)
    per_month = history.groupBy("enroll_month").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_number").alias("lo"),
        F.max("row_number").alias("hi"), F.countDistinct("row_number").alias("d")).collect()
    assert len(per_month) == 12
    assert all(r.n == copies and r.lo == 1 and r.hi == copies and r.d == copies for r in per_month)
    assert core.enrollment(staged).count() == 12

"""Condition gaps and risk ratios equal plain Python over the same rows."""

from __future__ import annotations

import collections
import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rosterflow import jobs
from rosterflow.operators.staging import stage_roster
from rosterflow.plans import risk
from rosterflow.sources import layouts as L
from rosterflow.sources.calendar import period_calendar
from rosterflow.sources.raw import read_report_tables


def plain_gaps(enrollment, attribution):
    """(beneficiary, year, version, number) -> (last month recorded, practice)."""
    last, listed, practice = {}, set(), {}
    for r in sorted(enrollment, key=lambda r: r.enrollment_start_date):
        year = r.enrollment_start_date.year
        listed.add((r.current_bene_mbi_id, year, r.hcc_version))
        for number, flag in enumerate(r.hcc_flags, 1):
            if flag == 1 and r.hcc_version is not None:
                last[r.current_bene_mbi_id, year, r.hcc_version, number] = r.enrollment_start_date
    for r in sorted(attribution, key=lambda r: r.year_month):
        practice[r.person_id, int(r.year_month[:4])] = r.payer_attributed_provider_practice
    return {(who, year + 1, version, number): (month, practice[who, year + 1])
            for (who, year, version, number), month in last.items()
            if (who, year + 1, version) in listed and (who, year + 1, version, number) not in last}


def found(gaps):
    rows = gaps.collect()
    got = {(r.current_bene_mbi_id, r.year, r.hcc_version, r.hcc_number): (r.last_recorded, r.practice) for r in rows}
    assert len(got) == len(rows)
    return got


def test_gaps_of_small_histories(spark):
    months = [  # made up: beneficiary, month, version, recorded numbers, practice
        ("A", "2023-03-01", "V24", {1, 5}, "p"), ("A", "2023-07-01", "V24", {5}, "p"), ("A", "2024-01-01", "V24", {9}, "q"),
        ("A", "2024-02-01", "V24", {1}, None),  # 5 is open; the last month has no practice
        ("B", "2023-01-01", "V24", {2}, "p"), ("B", "2024-01-01", "V28", {3}, "p"),  # another version opens no gap
        ("C", "2022-01-01", "V24", {2}, "p"), ("C", "2024-01-01", "V24", set(), "p"),  # a year was left out
        ("D", "2023-12-01", None, {2}, "p"), ("D", "2024-01-01", None, set(), "p"),
        ("E", "2023-12-01", "V24", {120}, "p"), ("E", "2024-01-01", "V24", set(), "r"), ("E", "2024-05-01", "V28", set(), "s")]
    enrollment = spark.createDataFrame(
        [(who, datetime.date.fromisoformat(m), v, [1 if i in has else (None, 0)[i % 2] for i in range(1, 121)])
         for who, m, v, has, _ in months],
        "current_bene_mbi_id string, enrollment_start_date date, hcc_version string, hcc_flags array<int>")
    attribution = spark.createDataFrame([(who, m[:4] + m[5:7], p) for who, m, _, _, p in months],
                                        "person_id string, year_month string, payer_attributed_provider_practice string")
    got = found(risk.hcc_recapture_gaps(enrollment, attribution))
    assert got == {("A", 2024, "V24", 5): (datetime.date(2023, 7, 1), None),
                   ("E", 2024, "V24", 120): (datetime.date(2023, 12, 1), "s")}
    assert got == plain_gaps(enrollment.collect(), attribution.collect())
    assert risk.hcc_recapture_gaps(enrollment.limit(0), attribution).count() == 0


def test_gaps_of_report_tables(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    enrollment = jobs.enrollment(spark, folder, root=scratch)
    attribution = jobs.provider_attribution(spark, folder, root=scratch)
    want = plain_gaps(enrollment.select("current_bene_mbi_id", "enrollment_start_date", "hcc_version", "hcc_flags").collect(),
                      attribution.collect())
    assert found(jobs.hcc_recapture_gaps(spark, folder)) == want and want


@pytest.mark.parametrize("year_of_base", ["Y2023", "Y2022"])
def test_ratio_reads_newest_issue_and_distinct_rows(spark, data_root, year_of_base):
    empty = read_report_tables(spark, f"{data_root}/sf0.001")[L.ROSTER].schema.names

    def row(who, period, issue, esrd, dis=None):  # made-up file names and scores
        values = {"bene_mbi_id": who, "file_name": f"P.A1.ACO.AALR.{period}.D249999.T000000{issue}_1-1.csv",
                  "esrd_score": esrd, "dis_score": dis}
        return tuple(values.get(c) for c in empty)

    rows = [row("A", year_of_base, 1, "2.00", "0"), row("B", "2024Q1", 1, "9.00"), row("B", "2024Q1", 2, "1.00", "1"),
            row("B", "2024Q1", 2, "1.00", "1"), row("C", "2024Q1", 2, "2.00"), row("D", "2024Q1", 2, None), row("E", "2024Q9", 1, "5")]
    roster = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in empty))
    got = {(r.file_period, r.score_name): tuple(r)[3:] for r in risk.benchmark_risk_ratio(roster, period_calendar(spark)).collect()}
    known = year_of_base == "Y2023"  # only the year before is the base
    assert len(got) == 8
    assert got["2024Q1", "esrd_score"] == (2, 1.5, 2.0 if known else None, 0.75 if known else None)
    assert got["2024Q1", "dis_score"] == (1, 1.0, 0.0 if known else None, None)
    assert got["2024Q1", "agdu_score"] == (0, None, None, None)


def test_ratio_of_report_tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    roster = stage_roster(read_report_tables(spark, folder)[L.ROSTER].distinct())
    newest, scores = {}, collections.defaultdict(list)
    for r in roster.select("performance_year", "file_period", "iteration", "segment_scores").where(
            F.col("file_name").isNotNull()).collect():
        key = r.performance_year, r.file_period
        newest[key] = max(newest.get(key, ""), r.iteration)
        for name, score in zip(L.SEGMENT_SCORE_COLUMNS, r.segment_scores):
            if score is not None:
                scores[key, r.iteration, name].append(score)
    got = jobs.benchmark_risk_ratio(spark, folder).collect()
    assert got
    for r in got:
        key = r.performance_year, r.file_period
        own = scores[key, newest[key], r.score_name]
        assert r.scored == len(own)
        assert r.mean_score == (pytest.approx(float(sum(own, Decimal(0)) / len(own))) if own else None)
        base = key[0], f"Y{int(key[0]) - 1}"
        of_base = scores[base, newest.get(base), r.score_name]
        assert r.base_mean == (pytest.approx(float(sum(of_base, Decimal(0)) / len(of_base))) if of_base else None)

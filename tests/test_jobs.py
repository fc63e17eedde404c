"""Registered jobs on the hand-made scenario of tests/golden.py, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from rosterflow import jobs
from rosterflow.sources import layouts as L
from tests import golden


def write_tables(spark, rows, folder) -> str:
    for table, df in golden.frames(spark, rows).items():
        df.coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, golden.scenario_rows(), tmp_path_factory.mktemp("reports"))


def name(issue: int, table: str = L.ROSTER) -> str:
    return golden.file_name(issue, table)


def rows(df, *columns) -> Counter:
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_stage_roster(spark, folder):
    df = jobs.stage_roster(spark, folder)
    assert df.count() == 13
    row = df.where((df.bene_mbi_id == "C") & (df.file_name == name(4))).first()
    assert row.enroll_flags == [0, None] + [1] * 10
    assert row.monthly_risk_scores == [Decimal("1.01")] * 12
    assert (row.bene_brth_dt, row.bene_death_dt, row.partd_months) == (dt.date(1950, 3, 15), None, 12)
    assert (row.file_period, row.performance_year, row.state_county_cd) == ("2024Q2", "2024", "01001")


def test_stage_side_tables(spark, folder):
    visits = rows(jobs.stage_practice_visits(spark, folder), "bene_mbi_id", "master_id", "b_em_line_cnt_t")
    assert visits == Counter([("A", "011", 5), ("A", "022", 3), ("D", "011", 4), ("D", "022", 4),
                              ("D", "033", None), ("H", "011", 2), ("H", "011", 2)])
    clinicians = rows(jobs.stage_clinician_visits(spark, folder), "bene_mbi_id", "npi_used", "pcs_count")
    assert clinicians == Counter([("A", "N1", 2), ("A", "N2", 3), ("A", "N3", 9), ("F", "N1", 1), ("H", "N1", 1),
                                  ("H", "N2", 1)])
    turnover = rows(jobs.stage_turnover(spark, folder), "file_name", "plur_r05", "ab_r01", "hmo_r03")
    assert turnover == Counter([(name(3, L.TURNOVER), 1, 0, 0), (name(4, L.TURNOVER), 0, 0, 1),
                                (name(0, L.TURNOVER), 0, 1, 0)])
    voluntary = rows(jobs.stage_voluntary(spark, folder), "bene_mbi_id", "file_period", "va_selection_only")
    assert voluntary == Counter([("H", "2024Q2", "1"), ("H", "2024Q2", "0")])
    underserved = rows(jobs.stage_underserved(spark, folder), "adi_natrank", "bene_dual_status", "bene_psnyrs")
    assert underserved == Counter([(13, 1, 1), (14, 1, 1)])


def test_typed_texts(spark, folder):
    assert rows(jobs.normalize_dates(spark, folder), "date_text", "date_value") == Counter(
        [("03/15/1950", dt.date(1950, 3, 15))])
    assert rows(jobs.normalize_scores(spark, folder), "score_text", "score_value") == Counter(
        [("1.005", Decimal("1.01"))])
    integers = dict(rows(jobs.conform_types(spark, folder), "int_text", "int_value"))
    assert integers[("12.0", 12)] == 1 and integers[("14", 14)] == 1


@pytest.mark.parametrize("job, column", [(jobs.normalize_scores, "bene_rsk_r_scre_01"),
                                         (jobs.conform_types, "enrollflag1")])
def test_bad_numbers_fail_whatever_the_session_says(spark, tmp_path, job, column):
    bad = write_tables(spark, {L.ROSTER: [golden.roster_row("A", 3) | {column: "x"}]}, tmp_path)
    spark.conf.set("spark.sql.ansi.enabled", "false")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        job(spark, bad).collect()


def test_join_turnover_calendar(spark, folder):
    got = rows(jobs.join_turnover_calendar(spark, folder), "file_name", "priority")
    assert got == Counter([(name(3, L.TURNOVER), 4), (name(4, L.TURNOVER), 4), (name(0, L.TURNOVER), 6)])


def test_practice_and_clinician_joins(spark, folder):
    none = [(b, name(i), None, None) for b, i in
            [("A", 2), ("B", 2), ("C", 3), ("C", 4), ("E", 2), ("E", 5), ("F", 3), ("F", 5), ("G", 7)]]
    # Both issues of the period match each of H's roster rows.
    practices = none + [("A", name(3), "011", 5), ("D", name(3), "011", 4)] + [
        ("H", name(i), "011", 2) for i in (3, 3, 4, 4)]
    assert rows(jobs.join_top_practice(spark, folder), "bene_mbi_id", "file_name", "top_tin",
                "tin_em_count") == Counter(practices)
    clinicians = none + [("A", name(3), "N2", 3), ("D", name(3), None, None)] + [
        ("H", name(i), npi, 1) for i in (3, 4) for npi in ("N1", "N2") for _ in range(2)]
    assert rows(jobs.join_top_clinician(spark, folder), "bene_mbi_id", "file_name", "top_npi",
                "npi_em_count") == Counter(clinicians)


def test_voluntary_underserved_and_turnover_joins(spark, folder):
    voluntary = jobs.join_voluntary(spark, folder)
    assert voluntary.count() == 15
    assert rows(voluntary.where("va_selection_only is not null"), "file_name", "va_selection_only") == Counter(
        [(name(i), flag) for i in (3, 4) for flag in ("0", "1")])
    underserved = jobs.join_underserved(spark, folder)
    assert underserved.count() == 15
    assert rows(underserved.where("adi_natrank is not null"), "file_name", "adi_natrank") == Counter(
        [(name(i), rank) for i in (3, 4) for rank in (13, 14)])
    turnover = jobs.join_turnover(spark, folder)
    assert turnover.count() == 13
    assert rows(turnover.where("hmo_r03 is not null"), "bene_mbi_id", "plur_r05", "ab_r01", "hmo_r03") == Counter(
        [("B", 0, 0, 1)])


def test_join_best_priority(spark, folder):
    df = jobs.join_best_priority(spark, folder).where("bene_mbi_id = 'A'")
    got = rows(df.where("enroll_month in (date'2023-04-01', date'2023-08-01')"),
               "enroll_month", "row_number", "priority", "min_priority")
    assert got == Counter([(dt.date(2023, 4, 1), 1, 5, 5), (dt.date(2023, 8, 1), 1, 4, 4),
                           (dt.date(2023, 8, 1), 2, 5, 4)])


def test_reports_and_checks(spark, folder):
    views = rows(jobs.publish_views(spark, folder), "view_name", "row_count")
    assert views == Counter([("stg_roster", 13), ("stg_practice_visits", 7), ("stg_clinician_visits", 6),
                             ("stg_turnover", 3), ("stg_voluntary", 2), ("stg_underserved", 2)])
    assert spark.table("stg_roster").count() == 13
    fanout = {(r.performance_year, r.file_period): (r.roster_rows, r.history_rows)
              for r in jobs.history_fanout_report(spark, folder).collect()}
    assert fanout[("2024", "2024Q1")] == (3, 36)
    assert fanout[("2024", "2024Q2")] == (7, 444)  # H's two rows give 384
    assert sum(history for _, history in fanout.values()) == 516
    # B is missing from the rosters of the periods that its turnover rows come from.
    orphans = rows(jobs.orphan_side_rows(spark, folder), "file_name", "orphan_rows")
    assert {k: n for k, n in orphans if n} == {name(i, L.TURNOVER): 1 for i in (0, 3, 4)}
    # B and E were in the first quarter's report only, which the second quarter's replaced from July on.
    lost = rows(jobs.superseded_months_audit(spark, folder), "bene_mbi_id", "priority", "min_priority")
    assert lost[("B", 5, 4)] == lost[("E", 5, 4)] == 9
    # C and H are in both issues of the period; A, D and F are missing from the second.
    reissued = rows(jobs.reissue_differences(spark, folder), "bene_mbi_id", "file_period")
    assert reissued == Counter([(b, "2024Q2") for b in "ADF"])
    scores = jobs.monthly_risk_score(spark, folder).collect()
    assert scores and all(r.scored == r.members and abs(r.mean_score - 1.01) < 1e-9 for r in scores)


def test_main_jobs_replace_their_tables(spark, folder, scratch):
    for job, table, count in [(jobs.assignment_history, "input_layer.assignment_history", 516),
                              (jobs.current_assignment, "input_layer.current_assignment", 78),
                              (jobs.enrollment, "raw_data.enrollment", 76),
                              (jobs.provider_attribution, "input_layer.provider_attribution", 76)]:
        for _ in range(2):
            assert job(spark, folder, root=scratch, prefix="own").count() == count
            assert spark.table(f"own_{table}").count() == count


def test_care_flow_between_practices(spark, folder):
    flow = jobs.care_flow_between_practices(spark, folder)
    got = rows(flow, "file_period", "issue", "home_practice", "serving_practice", "beneficiaries", "services")
    # A and H are at home in 011; F has services but no home practice.
    assert got == Counter([("2024Q2", "T0000001", "011", "011", 2, 6), ("2024Q2", "T0000001", "011", "022", 1, 9),
                           ("2024Q2", "T0000002", "011", "011", 1, 1)])


def test_clinician_shared_patients(spark, folder):
    got = jobs.clinician_shared_patients(spark, folder)
    # A sees all three; H sees N1 and N2 in different issues of the year.
    assert rows(got, "performance_year", "npi_a", "npi_b", "shared_beneficiaries") == Counter(
        [("2024", "N1", "N2", 2), ("2024", "N1", "N3", 1), ("2024", "N2", "N3", 1)])


def test_turnover_reconciliation(spark, tmp_path):
    listed = {"stays": (2, 3), "leaves": (2,), "explained": (2,), "contradicted": (2, 4), "skips": (0, 3)}
    reason = {c: "0" for c in L.TURNOVER_REASONS} | {"ab_r01": "1"}
    folder = write_tables(spark, {
        L.ROSTER: [golden.roster_row(who, issue) for who, issues in listed.items() for issue in issues],
        L.TURNOVER: [golden.side_row(L.TURNOVER, who, 3, **reason) for who in ("explained", "contradicted")]}, tmp_path)
    got = jobs.turnover_reconciliation(spark, folder)
    assert rows(got, "performance_year", "file_period", "bene_mbi_id", "finding") == Counter([
        ("2024", "2024Q2", "leaves", "no_reason"), ("2024", "2024Q2", "contradicted", "still_listed"),
        ("2024", "2024Q1", "skips", "no_reason")])


def test_publish_flat_enrollment(spark, folder, tmp_path):
    got = {r.column_name: r for r in jobs.publish_flat_enrollment(spark, folder, root=str(tmp_path), prefix="flat").collect()}
    enrolled = jobs.enrollment(spark, folder, root=str(tmp_path), prefix="flat").count()
    assert len(got) == 163 and got["current_bene_mbi_id"].filled_rows == enrolled
    assert (got["hcc_col_1"].data_type, got["dem_agnd_score"].data_type) == ("int", "decimal(38,2)")
    assert got["hcc_col_120"].position - got["hcc_col_1"].position == 119
    assert got["bene_death_date"].filled_rows == 0

"""A small, hand-made set of report rows where each beneficiary isolates one precedence rule.

All names, ids and values here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from rosterflow.sources import layouts as L

# Report issues used by the scenario: index -> file name stem.
STEMS = {
    0: "D249999.T0000001",        # PY2024 initial, window 2022-10..2023-09, priority 6
    1: "Y2022.D249999.T0000001",  # PY2024 benchmark 2022, priority 1
    2: "2024Q1.D249999.T0000001",  # window 2023-04..2024-03, priority 5
    3: "2024Q2.D249999.T0000001",  # window 2023-07..2024-06, priority 4
    4: "2024Q2.D249999.T0000002",  # re-issue of 3
    5: "D259999.T0000001",        # PY2025 initial, window 2023-10..2024-09, priority 6
    6: "2025Q1.D259999.T0000001",  # window 2024-04..2025-03, priority 5
    7: "2024Q4.D259999.T0000001",  # PY2025 with a period the calendar lacks
    8: "Y2024.D259999.T0000001",  # PY2025 benchmark 2024, priority 1
}
TABLE_NUMBER = {L.ROSTER: 1, L.PRACTICE_VISITS: 2, L.CLINICIAN_VISITS: 4, L.TURNOVER: 5,
                L.VOLUNTARY: 6, L.UNDERSERVED: 9}


def file_name(d: int, table: str) -> str:
    return f"P.A1234.ACO.AALR.{STEMS[d]}_1-{TABLE_NUMBER[table]}.csv"


def _person(mbi: str) -> dict:
    return {"bene_mbi_id": mbi, "bene_hic_num": None, "bene_1st_name": f"First{mbi}",
            "bene_last_name": f"Last{mbi}", "bene_sex_cd": "1", "bene_brth_dt": "03/15/1950",
            "bene_death_dt": None}


def roster_row(mbi: str, d: int, flags: dict[int, str | None] | None = None) -> dict:
    row = {c: "0" for c in L.columns_of(L.ROSTER)}
    row.update(_person(mbi))
    row.update({"geo_ssa_cnty_cd_name": "Some County", "geo_ssa_state_name": "ST",
                "state_county_cd": "01001", "va_tin": None, "va_npi": None,
                "asg_status": "Continuing", "hcc_version": "V24", "partd_months": "12.0"})
    for i in range(1, 13):
        row[f"enrollflag{i}"] = "1"
    for i, v in (flags or {}).items():
        row[f"enrollflag{i}"] = v
    for c in L.MONTHLY_SCORE_COLUMNS + L.SEGMENT_SCORE_COLUMNS + ["bene_psnyrs_dual"]:
        row[c] = "1.005"
    row["hcc_col_7"] = "1"
    row["directory_name"] = "/landing/test/"
    row["file_name"] = file_name(d, L.ROSTER)
    return row


def side_row(table: str, mbi: str, d: int, **values) -> dict:
    row = {c: None for c in L.columns_of(table)}
    if table != L.UNDERSERVED:
        row.update(_person(mbi))
    row["bene_mbi_id"] = mbi
    row.update(values)
    row["directory_name"] = "/landing/test/"
    row["file_name"] = file_name(d, table)
    return row


def frames(spark: SparkSession, rows: dict[str, list[dict]]) -> dict[str, DataFrame]:
    out = {}
    for table in L.TABLE_NAMES:
        cols = L.columns_of(table)
        schema = StructType([StructField(c, StringType()) for c in cols])
        out[table] = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows.get(table, [])],
                                           schema)
    return out


def scenario_rows() -> dict[str, list[dict]]:
    R, P, C, T, V, U = (L.ROSTER, L.PRACTICE_VISITS, L.CLINICIAN_VISITS, L.TURNOVER,
                        L.VOLUNTARY, L.UNDERSERVED)
    roster = [
        roster_row("A", 2), roster_row("A", 3),
        roster_row("B", 2),
        roster_row("C", 3), roster_row("C", 4, {1: "0", 2: None}),
        roster_row("D", 3),
        roster_row("E", 2), roster_row("E", 5),
        roster_row("F", 3), roster_row("F", 5),
        roster_row("G", 7),
        roster_row("H", 3), roster_row("H", 4),
    ]
    practice = [
        side_row(P, "A", 3, master_id="011", b_em_line_cnt_t="5"),
        side_row(P, "A", 3, master_id="022", b_em_line_cnt_t="3"),
        side_row(P, "D", 3, master_id="011", b_em_line_cnt_t="4"),
        side_row(P, "D", 3, master_id="022", b_em_line_cnt_t="4"),
        side_row(P, "D", 3, master_id="033", b_em_line_cnt_t=None),
        side_row(P, "H", 3, master_id="011", b_em_line_cnt_t="2"),
        side_row(P, "H", 4, master_id="011", b_em_line_cnt_t="2"),
    ]
    clinician = [
        side_row(C, "A", 3, master_id="011", npi_used="N1", pcs_count="2"),
        side_row(C, "A", 3, master_id="011", npi_used="N2", pcs_count="3"),
        side_row(C, "A", 3, master_id="022", npi_used="N3", pcs_count="9"),
        side_row(C, "F", 3, master_id="011", npi_used="N1", pcs_count="1"),
        side_row(C, "H", 3, master_id="011", npi_used="N1", pcs_count="1"),
        side_row(C, "H", 4, master_id="011", npi_used="N2", pcs_count="1"),
    ]
    zero = {r: "0" for r in L.TURNOVER_REASONS}
    turnover = [
        side_row(T, "B", 3, **{**zero, "plur_r05": "1"}),
        side_row(T, "B", 4, **{**zero, "hmo_r03": "1"}),
        side_row(T, "B", 0, **{**zero, "ab_r01": "1"}),
    ]
    voluntary = [side_row(V, "H", d, va_selection_only=str(d % 2)) for d in (3, 4)]
    underserved = [side_row(U, "H", d, adi_natrank=str(10 + d), bene_lis_status="0",
                            bene_dual_status="1", bene_psnyrs_lis_dual="0.75",
                            bene_psnyrs="1.0") for d in (3, 4)]
    return {R: roster, P: practice, C: clinician, T: turnover, V: voluntary, U: underserved}

"""Column layouts of the six raw report tables and the typing rule of each column.

Raw report tables hold text only.  Staging reads the columns named here (case-insensitive,
extra columns ignored, a missing column is an error) and types each by its rule:

``text``   kept unchanged
``date``   parsed by :func:`rosterflow.functions.casting.parse_report_date`
``score``  fixed-point decimal by :func:`rosterflow.functions.casting.to_score`
``int``    integer by :func:`rosterflow.functions.casting.to_report_int`
"""

from __future__ import annotations

TEXT, DATE, SCORE, INT = "text", "date", "score", "int"

ROSTER = "alr_roster"
PRACTICE_VISITS = "alr_practice_visits"
CLINICIAN_VISITS = "alr_clinician_visits"
TURNOVER = "alr_turnover"
VOLUNTARY = "alr_voluntary"
UNDERSERVED = "alr_underserved"

TABLE_NAMES = (ROSTER, PRACTICE_VISITS, CLINICIAN_VISITS, TURNOVER, VOLUNTARY, UNDERSERVED)

FILE_COLUMNS = [("directory_name", TEXT), ("file_name", TEXT)]

PERSON = [
    ("bene_mbi_id", TEXT),
    ("bene_hic_num", TEXT),
    ("bene_1st_name", TEXT),
    ("bene_last_name", TEXT),
    ("bene_sex_cd", TEXT),
    ("bene_brth_dt", DATE),
    ("bene_death_dt", DATE),
]

ENROLL_FLAG_COLUMNS = [f"enrollflag{i}" for i in range(1, 13)]
HCC_COLUMNS = [f"hcc_col_{i}" for i in range(1, 121)]
MONTHLY_SCORE_COLUMNS = [f"bene_rsk_r_scre_{i:02d}" for i in range(1, 13)]
# The eight segment scores, in report order.
SEGMENT_SCORE_COLUMNS = [
    "esrd_score", "dis_score", "agdu_score", "agnd_score",
    "dem_esrd_score", "dem_dis_score", "dem_agdu_score", "dem_agnd_score",
]
TURNOVER_REASONS = ["plur_r05", "ab_r01", "hmo_r03", "no_us_r02", "mdm_r04", "nofnd_r06"]
UNDERSERVED_VALUES = [
    "adi_natrank", "bene_lis_status", "bene_dual_status", "bene_psnyrs_lis_dual", "bene_psnyrs",
]

ROSTER_LAYOUT = (
    PERSON
    + [
        ("geo_ssa_cnty_cd_name", TEXT),
        ("geo_ssa_state_name", TEXT),
        ("state_county_cd", TEXT),
        ("in_va_max", INT),
        ("va_tin", TEXT),
        ("va_npi", TEXT),
        ("cba_flag", INT),
        ("assignment_type", INT),
        ("assigned_before", INT),
        ("asg_status", TEXT),
        ("partd_months", INT),
    ]
    + [(c, INT) for c in ENROLL_FLAG_COLUMNS]
    + [("hcc_version", TEXT)]
    + [(c, INT) for c in HCC_COLUMNS]
    + [(c, SCORE) for c in MONTHLY_SCORE_COLUMNS]
    + [(c, SCORE) for c in SEGMENT_SCORE_COLUMNS]
    + [("new_enrollee", INT), ("lti_status", INT), ("bene_race_cd", INT), ("bene_psnyrs_dual", SCORE)]
    + FILE_COLUMNS
)

PRACTICE_VISITS_LAYOUT = PERSON + [("master_id", TEXT), ("b_em_line_cnt_t", INT)] + FILE_COLUMNS
CLINICIAN_VISITS_LAYOUT = (
    PERSON + [("master_id", TEXT), ("npi_used", TEXT), ("pcs_count", INT)] + FILE_COLUMNS
)
TURNOVER_LAYOUT = PERSON + [(c, INT) for c in TURNOVER_REASONS] + FILE_COLUMNS
VOLUNTARY_LAYOUT = PERSON + [("va_selection_only", TEXT)] + FILE_COLUMNS
UNDERSERVED_LAYOUT = [("bene_mbi_id", TEXT)] + [(c, INT) for c in UNDERSERVED_VALUES] + FILE_COLUMNS

LAYOUTS = {
    ROSTER: ROSTER_LAYOUT,
    PRACTICE_VISITS: PRACTICE_VISITS_LAYOUT,
    CLINICIAN_VISITS: CLINICIAN_VISITS_LAYOUT,
    TURNOVER: TURNOVER_LAYOUT,
    VOLUNTARY: VOLUNTARY_LAYOUT,
    UNDERSERVED: UNDERSERVED_LAYOUT,
}

# Numbered roster columns that staging packs into arrays, in element order.
ROSTER_ARRAYS = {
    "enroll_flags": ENROLL_FLAG_COLUMNS,
    "hcc_flags": HCC_COLUMNS,
    "monthly_risk_scores": MONTHLY_SCORE_COLUMNS,
    "segment_scores": SEGMENT_SCORE_COLUMNS,
}


def columns_of(table: str, rule: str | None = None) -> list[str]:
    """Column names of a table's layout, optionally only those typed by ``rule``."""
    return [name for name, r in LAYOUTS[table] if rule is None or r == rule]

"""Reference SQL for DuckDB over the raw report tables, registered as views under their names.

Each constant states, in plain SQL written in the naive order (unpivot, join everything, rank,
then filter), what one job returns.  The tests run these in DuckDB and compare with the Spark
jobs, which use a different, shuffle-saving plan for the same result.
"""

from __future__ import annotations

from rosterflow.sources import layouts as L

DATE_TEXT = "'[0-9]{2}/[0-9]{2}/[0-9]{4}'"
ISO_TEXT = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"
ISO_TIME_TEXT = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"


def _date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, {DATE_TEXT}) "
            f"THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) "
            f"WHEN regexp_full_match({c}, {ISO_TEXT}) "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({c}, {ISO_TIME_TEXT}) "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d %H:%M:%S') AS DATE) END")


def _int(c: str) -> str:
    return f"CAST(round(CAST({c} AS DECIMAL(38, 18)), 0) AS INTEGER)"


def _score(c: str) -> str:
    return f"CAST({c} AS DECIMAL(38, 2))"


def _typed(table: str) -> str:
    out = []
    arrays = L.ROSTER_ARRAYS if table == L.ROSTER else {}
    first = {m[0]: (n, m) for n, m in arrays.items()}
    packed = {c for m in arrays.values() for c in m}
    rules = dict(L.LAYOUTS[table])

    def one(c: str) -> str:
        r = rules[c]
        return _date(c) if r == L.DATE else _score(c) if r == L.SCORE else _int(c) if r == L.INT else c

    for name, _ in L.LAYOUTS[table]:
        if name in first:
            n, members = first[name]
            out.append(f"[{', '.join(one(m) for m in members)}] AS {n}")
        elif name not in packed:
            out.append(f"{one(name)} AS {name}")
    return ", ".join(out)


TAGS = (
    "split_part(file_name, '.', 4) AS file_type, "
    "CASE WHEN starts_with(split_part(file_name, '.', 5), 'D') "
    "THEN 'Y20' || substring(split_part(file_name, '.', 5), 2, 2) "
    "ELSE split_part(file_name, '.', 5) END AS file_period, "
    "CASE WHEN starts_with(split_part(file_name, '.', 5), 'D') "
    "THEN '20' || substring(split_part(file_name, '.', 5), 2, 2) "
    "ELSE '20' || substring(split_part(file_name, '.', 6), 2, 2) END AS performance_year, "
    "CASE WHEN starts_with(split_part(file_name, '.', 5), 'D') "
    "THEN split_part(file_name, '.', 6) ELSE split_part(file_name, '.', 7) END AS iteration"
)

CALENDAR_CTE = """calendar AS (
  SELECT y AS performance_year_int,
         CASE WHEN kind = 'benchmark' THEN y - k ELSE y END AS report_year,
         CASE WHEN kind = 'benchmark' THEN 'Y' || CAST(y - k AS VARCHAR)
              WHEN kind = 'quarterly' THEN CAST(y AS VARCHAR) || 'Q' || CAST(k AS VARCHAR)
              ELSE 'Y' || CAST(y AS VARCHAR) END AS file_period,
         CASE WHEN y = 2026 AND kind = 'benchmark' AND k = 1 THEN DATE '2024-01-01'
              ELSE make_date(CAST(y + start_offset AS BIGINT), start_month, 1) END AS period_start_date,
         CAST(make_date(CAST(y + start_offset AS BIGINT), start_month, 1)
              + INTERVAL 12 MONTH - INTERVAL 1 DAY AS DATE) AS period_end_date,
         priority, kind AS file_type
  FROM range(2016, 2027) AS years(y)
  CROSS JOIN (VALUES
    ('benchmark', 3, -3, 1, 1), ('benchmark', 2, -2, 1, 1), ('benchmark', 1, -1, 1, 1),
    ('quarterly', 4, 0, 1, 2), ('quarterly', 3, -1, 10, 3), ('quarterly', 2, -1, 7, 4),
    ('quarterly', 1, -1, 4, 5), ('initial', 0, -2, 10, 6)
  ) AS periods(kind, k, start_offset, start_month, priority)
)"""


def _staged_cte(table: str, alias: str) -> str:
    return f"{alias} AS (SELECT {_typed(table)}, {TAGS} FROM {table})"


def _roster_columns() -> list[str]:
    arrays = L.ROSTER_ARRAYS
    first = {m[0]: n for n, m in arrays.items()}
    packed = {c for m in arrays.values() for c in m}
    out = []
    for name, _ in L.LAYOUTS[L.ROSTER]:
        if name in first:
            out.append(first[name])
        elif name not in packed:
            out.append(name)
    return out + ["file_type", "file_period", "performance_year", "iteration"]


def _fingerprint() -> str:
    parts = []
    for c in _roster_columns():
        if c in L.ROSTER_ARRAYS:
            parts.append(f"array_to_string(list_transform(r.{c}, lambda x: coalesce(CAST(x AS VARCHAR), '~')), ',')")
        else:
            parts.append(f"coalesce(CAST(r.{c} AS VARCHAR), '~')")
    return f"md5(concat_ws('|', {', '.join(parts)}))"


STAGED_CTES = ",\n".join([
    CALENDAR_CTE,
    _staged_cte(L.ROSTER, "stg_roster"),
    _staged_cte(L.PRACTICE_VISITS, "stg_practice"),
    _staged_cte(L.CLINICIAN_VISITS, "stg_clinician"),
    _staged_cte(L.TURNOVER, "stg_turnover"),
    _staged_cte(L.VOLUNTARY, "stg_voluntary"),
    _staged_cte(L.UNDERSERVED, "stg_underserved"),
])

ROSTER_MONTHS_CTES = STAGED_CTES + """,
roster_months AS (
  SELECT r.*, """ + _fingerprint() + """ AS fingerprint,
         m.month_number, r.enroll_flags[m.month_number] AS enroll_flag,
         c.report_year, c.period_start_date, c.period_end_date, c.priority,
         c.file_type AS alr_file_type,
         CAST(c.period_start_date + to_months(CAST(m.month_number - 1 AS INTEGER)) AS DATE)
           AS enroll_month
  FROM stg_roster r
  CROSS JOIN range(1, 13) AS m(month_number)
  LEFT JOIN calendar c
    ON r.performance_year = CAST(c.performance_year_int AS VARCHAR)
   AND r.file_period = c.file_period
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY bene_mbi_id, enroll_month
    ORDER BY performance_year ASC NULLS LAST, priority ASC NULLS LAST,
             iteration DESC NULLS LAST, file_name DESC NULLS LAST,
             month_number ASC NULLS LAST, enroll_flag DESC NULLS LAST,
             fingerprint ASC NULLS LAST) AS row_number
  FROM roster_months
),
best AS (
  SELECT performance_year, enroll_month, MIN(priority) AS min_priority
  FROM roster_months GROUP BY performance_year, enroll_month
),
current_rows AS (
  SELECT k.* FROM ranked k
  JOIN best b ON k.performance_year = b.performance_year AND k.enroll_month = b.enroll_month
  WHERE k.row_number = 1 AND k.priority = b.min_priority
),
enrolled_rows AS (SELECT * FROM current_rows WHERE enroll_flag > 0)"""

ENROLLMENT_SELECT = """SELECT bene_mbi_id AS current_bene_mbi_id,
  enroll_month AS enrollment_start_date, last_day(enroll_month) AS enrollment_end_date,
  strftime(enroll_month, '%Y%m') AS bene_member_month, bene_1st_name AS bene_first_name,
  bene_last_name, bene_sex_cd, bene_brth_dt AS bene_birth_date, bene_death_dt AS bene_death_date,
  geo_ssa_cnty_cd_name, geo_ssa_state_name, state_county_cd, assignment_type, assigned_before,
  asg_status, partd_months, hcc_version, hcc_flags, monthly_risk_scores, segment_scores,
  new_enrollee, lti_status, bene_race_cd, bene_psnyrs_dual, file_name,
  period_end_date AS file_date
FROM enrolled_rows"""

ENROLLMENT_SQL = f"WITH {ROSTER_MONTHS_CTES},\nenrollment AS ({ENROLLMENT_SELECT})\nSELECT * FROM enrollment"

TAG_DELIVERIES_SQL = f"""SELECT file_name, {TAGS} FROM (
  SELECT file_name FROM alr_roster UNION SELECT file_name FROM alr_practice_visits
  UNION SELECT file_name FROM alr_clinician_visits UNION SELECT file_name FROM alr_turnover
  UNION SELECT file_name FROM alr_voluntary UNION SELECT file_name FROM alr_underserved)"""

PERIOD_CALENDAR_SQL = f"""WITH {STAGED_CTES}
SELECT CAST(c.performance_year_int AS INTEGER) AS performance_year,
       CAST(c.report_year AS INTEGER) AS report_year, c.file_period, c.period_start_date,
       c.period_end_date, CAST(c.priority AS INTEGER) AS priority, c.file_type,
       CAST(COALESCE(f.n, 0) AS BIGINT) AS roster_file_count
FROM calendar c LEFT JOIN (
  SELECT performance_year, file_period, COUNT(DISTINCT file_name) AS n
  FROM stg_roster WHERE file_name IS NOT NULL GROUP BY 1, 2) f
ON CAST(c.performance_year_int AS VARCHAR) = f.performance_year AND c.file_period = f.file_period"""

RANK_MONTH_VERSIONS_SQL = f"""WITH {ROSTER_MONTHS_CTES}
SELECT bene_mbi_id, enroll_month, performance_year, file_period, iteration, file_name,
       CAST(month_number AS INTEGER) AS month_number, enroll_flag,
       CAST(priority AS INTEGER) AS priority, row_number
FROM ranked"""

BEST_PRIORITY_PER_MONTH_SQL = f"""WITH {ROSTER_MONTHS_CTES}
SELECT performance_year, enroll_month, CAST(min_priority AS INTEGER) AS min_priority FROM best"""

AUTHORITATIVE_FILTER_SQL = f"""WITH {ROSTER_MONTHS_CTES}
SELECT bene_mbi_id, enroll_month, file_name, performance_year, file_period,
       CAST(priority AS INTEGER) AS priority, enroll_flag
FROM current_rows"""

ENROLLED_FILTER_SQL = f"""WITH {ROSTER_MONTHS_CTES}
SELECT bene_mbi_id, enroll_month, file_name FROM enrolled_rows"""

COVERAGE_BOUNDS_SQL = f"""WITH {ROSTER_MONTHS_CTES}
SELECT bene_mbi_id, enroll_month AS enrollment_start_date,
       last_day(enroll_month) AS enrollment_end_date FROM enrolled_rows"""

MEMBER_MONTH_KEYS_SQL = f"""WITH {ROSTER_MONTHS_CTES}
SELECT bene_mbi_id, enroll_month, strftime(enroll_month, '%Y%m') AS year_month FROM enrolled_rows"""

UNPIVOT_MONTHS_SQL = f"""WITH {ROSTER_MONTHS_CTES}
SELECT bene_mbi_id, file_name, performance_year, file_period, iteration,
       CAST(month_number AS INTEGER) AS month_number, enroll_flag FROM roster_months"""

MONTH_ORDINALS_SQL = f"""WITH {ROSTER_MONTHS_CTES}
SELECT bene_mbi_id, file_name, 'enrollflag' || CAST(month_number AS VARCHAR) AS flag_column,
       CAST(month_number AS INTEGER) AS month_number, enroll_flag FROM roster_months"""

ENROLLMENT_MONTHS_SQL = f"""WITH {ROSTER_MONTHS_CTES}
SELECT bene_mbi_id, file_name, CAST(month_number AS INTEGER) AS month_number, enroll_month
FROM roster_months"""

JOIN_CALENDAR_SQL = f"""WITH {STAGED_CTES}
SELECT r.bene_mbi_id, r.file_name, r.performance_year, r.file_period, r.iteration,
       CAST(c.report_year AS INTEGER) AS report_year, c.period_start_date, c.period_end_date,
       CAST(c.priority AS INTEGER) AS priority, c.file_type AS alr_file_type
FROM stg_roster r LEFT JOIN calendar c
  ON r.performance_year = CAST(c.performance_year_int AS VARCHAR) AND r.file_period = c.file_period"""

SIDE_PICKS_BODY = """,
top_practice AS (
  SELECT * FROM (SELECT bene_mbi_id, performance_year, file_period, iteration, master_id,
                        b_em_line_cnt_t, file_name,
    ROW_NUMBER() OVER (PARTITION BY bene_mbi_id, file_period, performance_year, iteration
      ORDER BY b_em_line_cnt_t DESC NULLS LAST, master_id ASC NULLS LAST,
               file_name DESC NULLS LAST) AS pick
    FROM stg_practice) WHERE pick = 1
),
top_clinician AS (
  SELECT * FROM (SELECT bene_mbi_id, performance_year, file_period, iteration, master_id,
                        npi_used, pcs_count,
    ROW_NUMBER() OVER (PARTITION BY bene_mbi_id, file_period, performance_year, iteration, master_id
      ORDER BY pcs_count DESC NULLS LAST, npi_used ASC NULLS LAST,
               file_name DESC NULLS LAST) AS pick
    FROM stg_clinician) WHERE pick = 1
),
turnover_ranked AS (
  SELECT t.*, c.priority,
    ROW_NUMBER() OVER (PARTITION BY t.bene_mbi_id, t.performance_year
      ORDER BY c.priority ASC NULLS LAST, t.iteration DESC NULLS LAST,
               t.file_period DESC NULLS LAST, t.file_name DESC NULLS LAST,
               plur_r05 DESC NULLS LAST, ab_r01 DESC NULLS LAST, hmo_r03 DESC NULLS LAST,
               no_us_r02 DESC NULLS LAST, mdm_r04 DESC NULLS LAST, nofnd_r06 DESC NULLS LAST) AS pick
  FROM stg_turnover t LEFT JOIN calendar c
    ON t.performance_year = CAST(c.performance_year_int AS VARCHAR) AND t.file_period = c.file_period
),
latest_turnover AS (SELECT * FROM turnover_ranked WHERE pick = 1)"""
SIDE_PICKS_CTES = STAGED_CTES + SIDE_PICKS_BODY

TOP_PRACTICE_SQL = f"""WITH {SIDE_PICKS_CTES}
SELECT bene_mbi_id, performance_year, file_period, iteration, master_id, b_em_line_cnt_t, file_name
FROM top_practice"""

TOP_CLINICIAN_SQL = f"""WITH {SIDE_PICKS_CTES}
SELECT bene_mbi_id, performance_year, file_period, iteration, master_id, npi_used, pcs_count
FROM top_clinician"""

LATEST_TURNOVER_SQL = f"""WITH {SIDE_PICKS_CTES}
SELECT bene_mbi_id, performance_year, file_period, iteration,
       plur_r05, ab_r01, hmo_r03, no_us_r02, mdm_r04, nofnd_r06
FROM latest_turnover"""

TURNOVER_REASON_COUNTS_SQL = f"""WITH {SIDE_PICKS_CTES}
SELECT performance_year, reason, CAST(SUM(CASE WHEN v = 1 THEN 1 ELSE 0 END) AS BIGINT) AS beneficiaries
FROM (
  SELECT performance_year, 'plur_r05' AS reason, plur_r05 AS v FROM latest_turnover
  UNION ALL SELECT performance_year, 'ab_r01', ab_r01 FROM latest_turnover
  UNION ALL SELECT performance_year, 'hmo_r03', hmo_r03 FROM latest_turnover
  UNION ALL SELECT performance_year, 'no_us_r02', no_us_r02 FROM latest_turnover
  UNION ALL SELECT performance_year, 'mdm_r04', mdm_r04 FROM latest_turnover
  UNION ALL SELECT performance_year, 'nofnd_r06', nofnd_r06 FROM latest_turnover)
GROUP BY performance_year, reason"""

# Full history in the naive order: unpivot, attach every side row, rank, then filter.
ATTRIBUTION_CTES = ROSTER_MONTHS_CTES + SIDE_PICKS_BODY + """,
history AS (
  SELECT m.*, p.iteration AS practice_iteration, p.master_id AS top_tin,
         p.b_em_line_cnt_t AS tin_em_count, cl.iteration AS clinician_iteration,
         cl.npi_used AS top_npi, cl.pcs_count AS npi_em_count,
         v.iteration AS voluntary_iteration, v.va_selection_only,
         u.iteration AS underserved_iteration, u.adi_natrank, u.bene_lis_status,
         u.bene_dual_status, u.bene_psnyrs_lis_dual, u.bene_psnyrs
  FROM roster_months m
  LEFT JOIN top_practice p ON m.bene_mbi_id = p.bene_mbi_id AND m.file_period = p.file_period
       AND m.performance_year = p.performance_year
  LEFT JOIN top_clinician cl ON m.bene_mbi_id = cl.bene_mbi_id AND m.file_period = cl.file_period
       AND m.performance_year = cl.performance_year AND p.master_id = cl.master_id
  LEFT JOIN stg_voluntary v ON m.bene_mbi_id = v.bene_mbi_id AND m.file_period = v.file_period
       AND m.performance_year = v.performance_year
  LEFT JOIN stg_underserved u ON m.bene_mbi_id = u.bene_mbi_id AND m.file_period = u.file_period
       AND m.performance_year = u.performance_year
),
history_ranked AS (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY bene_mbi_id, enroll_month
    ORDER BY performance_year ASC NULLS LAST, priority ASC NULLS LAST,
             iteration DESC NULLS LAST, file_name DESC NULLS LAST, month_number ASC NULLS LAST,
             practice_iteration DESC NULLS LAST, clinician_iteration DESC NULLS LAST,
             voluntary_iteration DESC NULLS LAST, underserved_iteration DESC NULLS LAST,
             va_selection_only ASC NULLS LAST, adi_natrank ASC NULLS LAST,
             bene_lis_status ASC NULLS LAST, bene_dual_status ASC NULLS LAST,
             bene_psnyrs_lis_dual ASC NULLS LAST, bene_psnyrs ASC NULLS LAST,
             enroll_flag DESC NULLS LAST, fingerprint ASC NULLS LAST) AS history_rank
  FROM history
),
attributed AS (
  SELECT h.* FROM history_ranked h
  JOIN best b ON h.performance_year = b.performance_year AND h.enroll_month = b.enroll_month
  WHERE h.history_rank = 1 AND h.priority = b.min_priority AND h.enroll_flag > 0
),
provider_attribution AS (
  SELECT bene_mbi_id AS person_id, bene_mbi_id AS member_id, bene_mbi_id AS patient_id,
    strftime(enroll_month, '%Y%m') AS year_month, 'medicare' AS payer, 'medicare' AS plan,
    'medicare' AS data_source, top_npi AS payer_attributed_provider,
    top_tin AS payer_attributed_provider_practice,
    CAST(NULL AS VARCHAR) AS payer_attributed_provider_organization,
    CAST(NULL AS VARCHAR) AS payer_attributed_provider_lob,
    CAST(NULL AS VARCHAR) AS custom_attributed_provider,
    CAST(NULL AS VARCHAR) AS custom_attributed_provider_practice,
    CAST(NULL AS VARCHAR) AS custom_attributed_provider_organization,
    CAST(NULL AS VARCHAR) AS custom_attributed_provider_lob,
    CAST(NULL AS VARCHAR) AS last_run
  FROM attributed
)"""

PROVIDER_ATTRIBUTION_SQL = f"WITH {ATTRIBUTION_CTES}\nSELECT * FROM provider_attribution"

_ENROLLMENT_WITH = f"WITH {ROSTER_MONTHS_CTES},\nenrollment AS ({ENROLLMENT_SELECT})\n"

MONTHLY_ENROLLMENT_COUNTS_SQL = _ENROLLMENT_WITH + """SELECT enrollment_start_date,
  CAST(COUNT(DISTINCT current_bene_mbi_id) AS BIGINT) AS members
FROM enrollment GROUP BY enrollment_start_date"""

COUNTY_MEMBER_MONTHS_SQL = _ENROLLMENT_WITH + """SELECT state_county_cd, bene_member_month,
  CAST(COUNT(*) AS BIGINT) AS members FROM enrollment GROUP BY state_county_cd, bene_member_month"""

WINNING_DELIVERY_COUNTS_SQL = _ENROLLMENT_WITH + """SELECT file_name,
  CAST(COUNT(*) AS BIGINT) AS months,
  CAST(COUNT(DISTINCT current_bene_mbi_id) AS BIGINT) AS beneficiaries
FROM enrollment GROUP BY file_name"""

DECEASED_ENROLLED_MONTHS_SQL = _ENROLLMENT_WITH + """SELECT current_bene_mbi_id,
  enrollment_start_date, bene_death_date FROM enrollment
WHERE bene_death_date < enrollment_start_date"""

_ATTRIBUTION_WITH = f"WITH {ATTRIBUTION_CTES}\n"

ATTRIBUTION_COVERAGE_SQL = _ATTRIBUTION_WITH + """SELECT year_month,
  CAST(COUNT(*) AS BIGINT) AS enrolled,
  CAST(COUNT(payer_attributed_provider_practice) AS BIGINT) AS with_practice,
  CAST(COUNT(payer_attributed_provider) AS BIGINT) AS with_clinician
FROM provider_attribution GROUP BY year_month"""

PRACTICE_PANEL_MONTHS_SQL = _ATTRIBUTION_WITH + """SELECT payer_attributed_provider_practice,
  year_month, CAST(COUNT(DISTINCT person_id) AS BIGINT) AS members
FROM provider_attribution GROUP BY payer_attributed_provider_practice, year_month"""

CLINICIAN_PANEL_MONTHS_SQL = _ATTRIBUTION_WITH + """SELECT payer_attributed_provider_practice,
  payer_attributed_provider, year_month, CAST(COUNT(DISTINCT person_id) AS BIGINT) AS members
FROM provider_attribution
GROUP BY payer_attributed_provider_practice, payer_attributed_provider, year_month"""

ATTRIBUTION_STABILITY_SQL = _ATTRIBUTION_WITH + """,
attributed_months AS (
  SELECT person_id, CAST(strptime(year_month || '01', '%Y%m%d') AS DATE) AS m,
         payer_attributed_provider_practice AS master_id
  FROM provider_attribution WHERE payer_attributed_provider_practice IS NOT NULL
)
SELECT r.master_id, strftime(r.m, '%Y%m') AS year_month, CAST(COUNT(*) AS BIGINT) AS members,
       CAST(SUM(CASE WHEN n.master_id = r.master_id THEN 1 ELSE 0 END) AS BIGINT) AS retained,
       CAST(SUM(CASE WHEN n.master_id = r.master_id THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*)
         AS retention
FROM attributed_months r
LEFT JOIN attributed_months n
  ON n.person_id = r.person_id AND n.m = CAST(r.m + INTERVAL 1 MONTH AS DATE)
GROUP BY r.master_id, r.m"""

_RAW_FILES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, file_name, bene_mbi_id FROM {t}" for t in L.TABLE_NAMES)

DELIVERY_INVENTORY_SQL = f"""SELECT table_name, file_name, {TAGS},
  CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(DISTINCT bene_mbi_id) AS BIGINT) AS beneficiaries
FROM ({_RAW_FILES}) GROUP BY table_name, file_name"""

UNKNOWN_PERIOD_FILES_SQL = f"""WITH {CALENDAR_CTE},
files AS (SELECT table_name, file_name, {TAGS}, CAST(COUNT(*) AS BIGINT) AS row_count
          FROM ({_RAW_FILES}) GROUP BY table_name, file_name)
SELECT table_name, file_name, row_count FROM files f
WHERE NOT EXISTS (SELECT 1 FROM calendar c
  WHERE CAST(c.performance_year_int AS VARCHAR) = f.performance_year AND c.file_period = f.file_period)"""

SOURCE_SCAN_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {t}"
    for t in L.TABLE_NAMES)

# Per query name, the reference SQL that states its result.
REFERENCE_SQL = {
    "source_scan": SOURCE_SCAN_SQL,
    "tag_deliveries": TAG_DELIVERIES_SQL,
    "period_calendar": PERIOD_CALENDAR_SQL,
    "unpivot_months": UNPIVOT_MONTHS_SQL,
    "month_ordinals": MONTH_ORDINALS_SQL,
    "enrollment_months": ENROLLMENT_MONTHS_SQL,
    "join_calendar": JOIN_CALENDAR_SQL,
    "top_practice": TOP_PRACTICE_SQL,
    "top_clinician": TOP_CLINICIAN_SQL,
    "latest_turnover": LATEST_TURNOVER_SQL,
    "rank_month_versions": RANK_MONTH_VERSIONS_SQL,
    "best_priority_per_month": BEST_PRIORITY_PER_MONTH_SQL,
    "authoritative_filter": AUTHORITATIVE_FILTER_SQL,
    "enrolled_filter": ENROLLED_FILTER_SQL,
    "coverage_bounds": COVERAGE_BOUNDS_SQL,
    "member_month_keys": MEMBER_MONTH_KEYS_SQL,
    "enrollment": ENROLLMENT_SQL,
    "provider_attribution": PROVIDER_ATTRIBUTION_SQL,
    "monthly_enrollment_counts": MONTHLY_ENROLLMENT_COUNTS_SQL,
    "county_member_months": COUNTY_MEMBER_MONTHS_SQL,
    "winning_delivery_counts": WINNING_DELIVERY_COUNTS_SQL,
    "deceased_enrolled_months": DECEASED_ENROLLED_MONTHS_SQL,
    "attribution_coverage": ATTRIBUTION_COVERAGE_SQL,
    "practice_panel_months": PRACTICE_PANEL_MONTHS_SQL,
    "clinician_panel_months": CLINICIAN_PANEL_MONTHS_SQL,
    "attribution_stability": ATTRIBUTION_STABILITY_SQL,
    "turnover_reason_counts": TURNOVER_REASON_COUNTS_SQL,
    "delivery_inventory": DELIVERY_INVENTORY_SQL,
    "unknown_period_files": UNKNOWN_PERIOD_FILES_SQL,
}

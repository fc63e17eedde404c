"""The enrollment job: history, current assignment, enrollment and provider attribution.

Plan shape, chosen for scale:

* Every input is hash-partitioned once on ``bene_mbi_id`` (see :mod:`rosterflow.session`).
  Side-table picks, the roster joins, the unpivot and the month ranking then run inside those
  partitions with no further shuffle of the wide roster.
* The side tables join at roster grain, before the twelve-fold unpivot.
* The calendar and the best-priority table are broadcast; both are bounded by the calendar
  (8 rows per year, 12 months per period).
* Current assignment keeps one version per beneficiary-month.  It first reduces each side table
  to the row that would win the ranking for its key, so it joins one-to-one instead of
  materializing the side-table fan-out that history must keep.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow import session
from rosterflow.functions.months import month_end, year_month_key
from rosterflow.operators import enrich, selection, staging, versions
from rosterflow.sources import layouts as L
from rosterflow.sources.calendar import period_calendar
from rosterflow.sources.raw import read_report_tables

HISTORY_COLUMNS = (
    ["row_number", "enroll_month", "month_number", "enroll_flag"]
    + [n for n, _ in L.PERSON]
    + ["geo_ssa_cnty_cd_name", "geo_ssa_state_name", "state_county_cd", "in_va_max", "va_tin",
       "va_npi", "cba_flag", "assignment_type", "assigned_before", "asg_status", "partd_months",
       "hcc_version", "hcc_flags", "monthly_risk_scores", "segment_scores", "new_enrollee",
       "lti_status", "bene_race_cd", "bene_psnyrs_dual", "directory_name", "file_name",
       "file_type", "file_period", "performance_year", "iteration", "report_year",
       "period_start_date", "period_end_date", "priority", "alr_file_type", "top_tin",
       "tin_em_count", "top_npi", "npi_em_count", "va_selection_only"]
    + L.UNDERSERVED_VALUES
    + ["turnover_reasons"]
)

def enrollment_columns() -> list:
    """Projection of an enrolled current row onto the enrollment layout."""
    return [
    F.col("bene_mbi_id").alias("current_bene_mbi_id"),
    F.col("enroll_month").alias("enrollment_start_date"),
    month_end("enroll_month").alias("enrollment_end_date"),
    year_month_key("enroll_month").alias("bene_member_month"),
    F.col("bene_1st_name").alias("bene_first_name"),
    "bene_last_name",
    "bene_sex_cd",
    F.col("bene_brth_dt").alias("bene_birth_date"),
    F.col("bene_death_dt").alias("bene_death_date"),
    "geo_ssa_cnty_cd_name", "geo_ssa_state_name", "state_county_cd", "assignment_type",
    "assigned_before", "asg_status", "partd_months", "hcc_version", "hcc_flags",
    "monthly_risk_scores", "segment_scores", "new_enrollee", "lti_status", "bene_race_cd",
    "bene_psnyrs_dual", "file_name",
    F.col("period_end_date").alias("file_date"),
    ]


def attribution_columns() -> list:
    """Projection of an enrolled current row onto the attribution layout."""
    null_text = F.lit(None).cast("string")
    return [
    F.col("bene_mbi_id").alias("person_id"),
    F.col("bene_mbi_id").alias("member_id"),
    F.col("bene_mbi_id").alias("patient_id"),
    year_month_key("enroll_month").alias("year_month"),
    F.lit("medicare").alias("payer"),
    F.lit("medicare").alias("plan"),
    F.lit("medicare").alias("data_source"),
    F.col("top_npi").alias("payer_attributed_provider"),
    F.col("top_tin").alias("payer_attributed_provider_practice"),
    null_text.alias("payer_attributed_provider_organization"),
    null_text.alias("payer_attributed_provider_lob"),
    null_text.alias("custom_attributed_provider"),
    null_text.alias("custom_attributed_provider_practice"),
    null_text.alias("custom_attributed_provider_organization"),
    null_text.alias("custom_attributed_provider_lob"),
    null_text.alias("last_run"),
    ]


@dataclass
class Staged:
    """The six staged report tables and the reporting calendar, partitioned by beneficiary."""

    roster: DataFrame
    practice_visits: DataFrame
    clinician_visits: DataFrame
    turnover: DataFrame
    voluntary: DataFrame
    underserved: DataFrame
    calendar: DataFrame
    # The staged roster before partitioning, for small aggregates that need no co-location.
    roster_unpartitioned: DataFrame | None = None
    # All staged tables before partitioning, and the partition count used.
    unpartitioned: dict[str, DataFrame] | None = None
    partitions: int | None = None

    @property
    def roster_any_layout(self) -> DataFrame:
        return self.roster if self.roster_unpartitioned is None else self.roster_unpartitioned

    @classmethod
    def from_raw(cls, spark: SparkSession, raw: dict[str, DataFrame],
                 calendar: DataFrame | None = None, partitions: int | None = None,
                 co_partition: bool = True) -> "Staged":
        """Stage raw tables; ``co_partition`` hash-partitions each by beneficiary id once."""
        session.tune(spark)
        staged = staging.stage_all(raw)

        def by_bene(df: DataFrame) -> DataFrame:
            if not co_partition:
                return df
            if partitions:
                return df.repartition(partitions, "bene_mbi_id")
            return df.repartition("bene_mbi_id")

        return cls(
            roster=by_bene(staged[L.ROSTER]),
            practice_visits=by_bene(staged[L.PRACTICE_VISITS]),
            clinician_visits=by_bene(staged[L.CLINICIAN_VISITS]),
            turnover=by_bene(staged[L.TURNOVER]),
            voluntary=by_bene(staged[L.VOLUNTARY]),
            underserved=by_bene(staged[L.UNDERSERVED]),
            calendar=calendar if calendar is not None else period_calendar(spark),
            roster_unpartitioned=staged[L.ROSTER],
            unpartitioned=staged if co_partition else None,
            partitions=partitions,
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str | None = None, names=None,
             calendar: DataFrame | None = None, co_partition: bool = True) -> "Staged":
        return cls.from_raw(spark, read_report_tables(spark, folder, names), calendar,
                            co_partition=co_partition)

    @classmethod
    def of_roster(cls, roster: DataFrame, calendar: DataFrame) -> "Staged":
        """Staged roster rows alone, which is all that enrollment depends on."""
        return cls(roster.repartition("bene_mbi_id"), None, None, None, None, None, calendar, roster)

    def only_years_up_to(self, year: int) -> "Staged":
        """The same inputs restricted to deliveries whose performance year is at most ``year``."""
        def keep(df: DataFrame) -> DataFrame:
            return df.where(F.col("performance_year").try_cast("int") <= year)

        return Staged(keep(self.roster), keep(self.practice_visits), keep(self.clinician_visits),
                      keep(self.turnover), keep(self.voluntary), keep(self.underserved),
                      self.calendar, keep(self.roster_any_layout),
                      None if self.unpartitioned is None
                      else {t: keep(df) for t, df in self.unpartitioned.items()},
                      self.partitions)

    def without_copies(self) -> "Staged":
        """The same inputs with exact copies of a row collapsed, then partitioned by beneficiary.

        Copies rank identically, so results that keep one version per beneficiary-month do
        not need them.  ``distinct`` combines copies in each task before its shuffle, so a file
        loaded many times over never sends all its copies to one task.
        """
        if self.unpartitioned is None:
            return self
        u = self.unpartitioned

        def collapsed(df: DataFrame) -> DataFrame:
            df = df.distinct()
            if self.partitions:
                return df.repartition(self.partitions, "bene_mbi_id")
            return df.repartition("bene_mbi_id")

        return Staged(collapsed(u[L.ROSTER]), collapsed(u[L.PRACTICE_VISITS]),
                      collapsed(u[L.CLINICIAN_VISITS]), collapsed(u[L.TURNOVER]),
                      collapsed(u[L.VOLUNTARY]), collapsed(u[L.UNDERSERVED]),
                      self.calendar, u[L.ROSTER])


def _roster_rows(staged: Staged) -> DataFrame:
    return versions.with_fingerprint(staged.roster)


# What ranks the versions of a beneficiary-month, and the flags.
VERSION_KEYS = ["bene_mbi_id", "file_name", "file_period", "performance_year", "iteration",
                "enroll_flags"]
PRACTICE_COLUMNS = selection.DELIVERY_KEYS + ["master_id", "b_em_line_cnt_t", "file_name"]
CLINICIAN_COLUMNS = selection.DELIVERY_KEYS + ["master_id", "npi_used", "pcs_count", "file_name"]


def _few_columns(staged: Staged, name: str, table: str, columns: list[str]) -> DataFrame:
    """Distinct values of some columns of a staged table, partitioned by beneficiary."""
    df = getattr(staged, name) if staged.unpartitioned is None else staged.unpartitioned[table]
    df = df.select(*columns).distinct()
    if staged.partitions:
        return df.repartition(staged.partitions, "bene_mbi_id")
    return df.repartition("bene_mbi_id")


def version_rows(staged: Staged) -> DataFrame:
    """Distinct roster rows with only what ranks their months, and the flags."""
    return _few_columns(staged, "roster", L.ROSTER, VERSION_KEYS)


def _narrow_practice_choices(staged: Staged) -> DataFrame:
    """Top practices and clinicians of each delivery, from only the columns that settle them."""
    return enrich.practice_choices(
        selection.top_practice(
            _few_columns(staged, "practice_visits", L.PRACTICE_VISITS, PRACTICE_COLUMNS)),
        selection.top_clinician(
            _few_columns(staged, "clinician_visits", L.CLINICIAN_VISITS, CLINICIAN_COLUMNS)))


def _first_practice(staged: Staged) -> DataFrame:
    """The practice and clinician that rank first for each beneficiary, period and year."""
    return selection.first_per_group(_narrow_practice_choices(staged), enrich.PERIOD_KEYS, versions.side_order()[:2])


def _with_first_sides(rows: DataFrame, staged: Staged) -> DataFrame:
    """Attach the row of each side table that ranks first for the beneficiary, period and year."""
    keys, order = enrich.PERIOD_KEYS, versions.side_order()
    distinct = staged.without_copies()
    voluntary = selection.first_per_group(enrich.voluntary_side(distinct.voluntary), keys, [order[2], order[4]])
    underserved = selection.first_per_group(enrich.underserved_side(distinct.underserved), keys, [order[3]] + order[5:])
    return (rows.join(_first_practice(staged), keys, "left").join(voluntary, keys, "left")
            .join(underserved, keys, "left")
            .join(_latest_turnover(distinct), ["bene_mbi_id", "performance_year"], "left"))


def authoritative_months(staged: Staged, attach=None) -> DataFrame:
    """The authoritative version of each beneficiary-month with its ranking keys and flag only.

    ``attach`` may add columns to the roster rows that depend on beneficiary, period and year alone.  Roster rows
    that tie in the ranking keys share them, so the wide roster columns are never read.
    """
    rows = version_rows(staged)
    if attach:
        rows = attach(rows)
    months = versions.enrollment_months(rows, staged.calendar)
    best = versions.best_priority_from_periods(staged.roster_any_layout, staged.calendar)
    return versions.authoritative(versions.first_versions(months, versions.narrow_order()), best)


def enrolled_months(staged: Staged) -> DataFrame:
    """The enrolled beneficiary-months and their report files, without the other enrollment columns."""
    return versions.enrolled(authoritative_months(staged)).select(
        F.col("bene_mbi_id").alias("current_bene_mbi_id"),
        F.col("enroll_month").alias("enrollment_start_date"),
        month_end("enroll_month").alias("enrollment_end_date"),
        year_month_key("enroll_month").alias("bene_member_month"), "file_name")


def _latest_turnover(staged: Staged) -> DataFrame:
    return enrich.turnover_side(selection.latest_turnover(staged.turnover, staged.calendar))


def _practice_choices(staged: Staged) -> DataFrame:
    return enrich.practice_choices(selection.top_practice(staged.practice_visits),
                                   selection.top_clinician(staged.clinician_visits))


def _history_rows(staged: Staged) -> DataFrame:
    """Roster rows joined to calendar and side tables, unpivoted and dated (not yet ranked)."""
    rows = (
        _roster_rows(staged)
        .join(_practice_choices(staged), enrich.PERIOD_KEYS, "left")
        .join(enrich.voluntary_side(staged.voluntary), enrich.PERIOD_KEYS, "left")
        .join(enrich.underserved_side(staged.underserved), enrich.PERIOD_KEYS, "left")
        .join(_latest_turnover(staged), ["bene_mbi_id", "performance_year"], "left")
    )
    return versions.enrollment_months(rows, staged.calendar)


COPIES = "_copies"
# Copies of one version are re-expanded in chunks of at most this many rows.
EXPAND_CHUNK = 10_000
# Stands for a missing beneficiary id while history is put together.
NO_BENE = "\0"


def _counted(df: DataFrame, name: str = COPIES) -> DataFrame:
    """Distinct rows with their number of exact copies, combined map-side before the shuffle."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def assignment_history(staged: Staged) -> DataFrame:
    """Every version of every beneficiary-month, enriched and ranked (194 report columns).

    Side-table repeats and re-issues multiply rows, as the report joins ignore iteration, and
    duplicate raw rows stay.  Exact copies are counted rather than carried: each distinct
    version is ranked once with the number of rows it stands for, its first ``row_number`` is
    the running total of the counts before it, and it is expanded back into that many rows.
    A file loaded many times over thus never makes the ranking sort its copies.  Versions are ranked by
    their keys and flags alone.  The wide roster columns are shuffled once, by beneficiary like all else, so they meet
    the ranked versions where these are.
    """
    if staged.unpartitioned is None:
        ranked = versions.rank_versions(
            _history_rows(staged),
            versions.roster_order() + versions.conflict_order() + versions.side_order())
        return ranked.select(*HISTORY_COLUMNS)
    u = staged.unpartitioned

    def by_bene(df: DataFrame) -> DataFrame:
        if staged.partitions:
            return df.repartition(staged.partitions, "bene_mbi_id")
        return df.repartition("bene_mbi_id")

    distinct = staged.without_copies()
    # A missing beneficiary id must find its own row again; no side table holds the mark.
    keyed = versions.with_row_key(u[L.ROSTER]).withColumn("bene_mbi_id", F.coalesce("bene_mbi_id", F.lit(NO_BENE)))
    roster = by_bene(_counted(keyed.select(*VERSION_KEYS, *versions.ROW_KEY), "_roster_copies"))
    voluntary = by_bene(_counted(enrich.voluntary_side(u[L.VOLUNTARY]), "_voluntary_copies"))
    underserved = by_bene(_counted(enrich.underserved_side(u[L.UNDERSERVED]),
                                   "_underserved_copies"))
    rows = (
        roster
        .join(_narrow_practice_choices(staged), enrich.PERIOD_KEYS, "left")
        .join(voluntary, enrich.PERIOD_KEYS, "left")
        .join(underserved, enrich.PERIOD_KEYS, "left")
        .join(_latest_turnover(distinct), ["bene_mbi_id", "performance_year"], "left")
        .withColumn(COPIES, F.col("_roster_copies")
                    * F.coalesce("_voluntary_copies", F.lit(1))
                    * F.coalesce("_underserved_copies", F.lit(1)))
    )
    months = versions.enrollment_months(rows, staged.calendar)
    order = versions.roster_order() + versions.conflict_order() + versions.side_order()
    w = (Window.partitionBy(*versions.MONTH_KEYS).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = F.sum(COPIES).over(w)
    # Number the versions first; only then split each into its chunks of copies.
    attached = [c for c in HISTORY_COLUMNS if c in months.columns and (c == "bene_mbi_id" or c not in keyed.columns)]
    numbered = months.select(*attached, *versions.ROW_KEY, COPIES, (last - F.col(COPIES) + 1).alias("_first"))
    chunk = F.explode(F.sequence(F.lit(0), ((F.col(COPIES) - 1) / EXPAND_CHUNK).cast("long")))
    chunked = numbered.select("*", chunk.alias("_chunk"))
    lo = F.col("_first") + F.col("_chunk") * EXPAND_CHUNK
    hi = F.least(lo + EXPAND_CHUNK - 1, F.col("_first") + F.col(COPIES) - 1)
    expanded = chunked.select(*attached, *versions.ROW_KEY, F.explode(F.sequence(lo, hi)).alias("row_number"))
    wide = versions.keyed_rows(by_bene(keyed))
    return expanded.join(wide, ["bene_mbi_id", *versions.ROW_KEY]).select(*[
        F.nullif("bene_mbi_id", F.lit(NO_BENE)).alias(c) if c == "bene_mbi_id"
        else F.col(c if c in expanded.columns else f"_row.{c}") for c in HISTORY_COLUMNS])


# Columns that only the side tables fill, with their types.
SIDE_COLUMNS = [("top_tin", "string"), ("tin_em_count", "int"), ("top_npi", "string"), ("npi_em_count", "int"),
                ("va_selection_only", "string"), *[(c, "int") for c in L.UNDERSERVED_VALUES],
                ("turnover_reasons", "array<int>")]


def current_assignment(staged: Staged, with_sides: bool = True) -> DataFrame:
    """The authoritative version of each beneficiary-month, enrolled or not.

    Versions are ranked by their keys and flags alone, and only the chosen ones get the other roster columns.
    With ``with_sides=False`` the practice, clinician, voluntary, underserved and turnover
    columns are left null; enrollment needs none of them, so it skips those joins.
    """
    if with_sides:
        months = authoritative_months(staged, lambda rows: _with_first_sides(rows, staged))
    else:
        months = authoritative_months(staged).select("*", *[F.lit(None).cast(t).alias(c) for c, t in SIDE_COLUMNS])
    return versions.with_roster_columns(months, staged.roster_any_layout).select(*HISTORY_COLUMNS)


def enrollment(staged: Staged) -> DataFrame:
    """One row per enrolled beneficiary-month with demographics, conditions and scores."""
    months = versions.enrolled(authoritative_months(staged))
    return versions.with_roster_columns(months, staged.roster_any_layout).select(*enrollment_columns())


def provider_attribution(staged: Staged) -> DataFrame:
    """Practice and clinician of each enrolled beneficiary-month (nulls kept)."""
    return versions.enrolled(
        authoritative_months(staged, lambda rows: rows.join(_first_practice(staged), enrich.PERIOD_KEYS, "left"))).select(
        *attribution_columns())

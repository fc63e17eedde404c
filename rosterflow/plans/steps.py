"""Single steps of the enrollment job, each exposed as its own DataFrame for inspection.

These return the keys plus the columns a step computes, so a data team can audit one rule at a
time (file-name tags, date parsing, side-table picks, one join, the ranking) on full data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.deliveries import delivery_tags
from rosterflow.functions import casting
from rosterflow.functions.months import month_end, year_month_key
from rosterflow.operators import enrich, selection, versions
from rosterflow.plans import core
from rosterflow.plans.core import Staged
from rosterflow.sources import layouts as L
from rosterflow.sources.calendar import CALENDAR_COLUMNS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def tag_deliveries(raw: dict[str, DataFrame]) -> DataFrame:
    """Delivery tags of every distinct file name in the raw tables (a null name included)."""
    names = _union([df.select("file_name") for df in raw.values()]).distinct()
    return names.select("file_name", *delivery_tags("file_name"))


def normalize_dates(raw: dict[str, DataFrame]) -> DataFrame:
    """Every distinct date text of the person columns with the date it reads as."""
    texts = _union([
        df.select(F.explode(F.array("bene_brth_dt", "bene_death_dt")).alias("date_text"))
        for name, df in raw.items() if name != L.UNDERSERVED
    ]).where(F.col("date_text").isNotNull()).distinct()
    return texts.select("date_text", casting.parse_report_date("date_text").alias("date_value"))


def normalize_scores(raw: dict[str, DataFrame], scale: int = casting.SCORE_SCALE) -> DataFrame:
    """Every distinct roster score text with its fixed-point value; bad text fails the job."""
    cols = L.columns_of(L.ROSTER, L.SCORE)
    texts = raw[L.ROSTER].select(F.explode(F.array(*cols)).alias("score_text")) \
        .where(F.col("score_text").isNotNull()).distinct()
    return texts.select("score_text", casting.to_score("score_text", scale).alias("score_value"))


def conform_types(raw: dict[str, DataFrame]) -> DataFrame:
    """Every distinct integer-typed text with its integer value; bad text fails the job."""
    texts = _union([
        df.select(F.explode(F.array(*L.columns_of(name, L.INT))).alias("int_text"))
        for name, df in raw.items() if L.columns_of(name, L.INT)
    ]).where(F.col("int_text").isNotNull()).distinct()
    return texts.select("int_text", casting.to_report_int("int_text").alias("int_value"))


def period_calendar_with_counts(staged: Staged) -> DataFrame:
    """The calendar with how many distinct roster files carry each period."""
    files = staged.roster.where(F.col("file_name").isNotNull()) \
        .groupBy("performance_year", "file_period") \
        .agg(F.countDistinct("file_name").alias("roster_file_count"))
    cal = staged.calendar.withColumn("_py", F.col("performance_year").cast("string"))
    out = cal.join(F.broadcast(files.withColumnRenamed("performance_year", "_py")),
                   ["_py", "file_period"], "left")
    return out.select(*CALENDAR_COLUMNS,
                      F.coalesce("roster_file_count", F.lit(0)).cast("long").alias("roster_file_count"))


def unpivot_months(staged: Staged) -> DataFrame:
    return versions.unpivot_months(staged.roster).select(
        "bene_mbi_id", "file_name", "performance_year", "file_period", "iteration",
        "month_number", "enroll_flag")


FLAG_COLUMN = "enrollflag"


def month_ordinals(roster: DataFrame) -> DataFrame:
    """Each monthly flag of the raw roster with the name of its column and the month read from that name.

    ``enrollflag7`` is month 7 of the window, wherever the column stands in the table.
    """
    flags = [c for c in roster.columns if c.lower().removeprefix(FLAG_COLUMN).isdigit()]
    months = roster.unpivot(["bene_mbi_id", "file_name"], flags, "_column", "_flag")
    name = F.lower("_column")
    return months.select("bene_mbi_id", "file_name", name.alias("flag_column"),
                         F.replace(name, F.lit(FLAG_COLUMN), F.lit("")).cast("int").alias("month_number"),
                         casting.to_report_int("_flag").alias("enroll_flag"))


def enrollment_months(staged: Staged) -> DataFrame:
    return versions.enrollment_months(staged.roster, staged.calendar).select(
        "bene_mbi_id", "file_name", "month_number", "enroll_month")


def join_calendar(staged: Staged) -> DataFrame:
    return enrich.join_calendar(staged.roster, staged.calendar).select(
        "bene_mbi_id", "file_name", "performance_year", "file_period", "iteration",
        *enrich.CALENDAR_ADDED)


def join_turnover_calendar(staged: Staged) -> DataFrame:
    return selection.turnover_with_priority(staged.turnover, staged.calendar).select(
        "bene_mbi_id", "file_name", "performance_year", "file_period", "iteration", "priority")


def top_practice(staged: Staged) -> DataFrame:
    return selection.top_practice(staged.practice_visits)


def top_clinician(staged: Staged) -> DataFrame:
    return selection.top_clinician(staged.clinician_visits)


def latest_turnover(staged: Staged) -> DataFrame:
    return selection.latest_turnover(staged.turnover, staged.calendar)


def join_top_practice(staged: Staged) -> DataFrame:
    return enrich.join_top_practice(staged.roster, selection.top_practice(staged.practice_visits)) \
        .select("bene_mbi_id", "file_name", "practice_iteration", "top_tin", "tin_em_count")


def join_top_clinician(staged: Staged) -> DataFrame:
    with_practice = enrich.join_top_practice(
        staged.roster, selection.top_practice(staged.practice_visits))
    return enrich.join_top_clinician(
        with_practice, selection.top_clinician(staged.clinician_visits)).select(
        "bene_mbi_id", "file_name", "practice_iteration", "top_tin", "clinician_iteration",
        "top_npi", "npi_em_count")


def join_voluntary(staged: Staged) -> DataFrame:
    return enrich.join_voluntary(staged.roster, staged.voluntary).select(
        "bene_mbi_id", "file_name", "voluntary_file_name", "va_selection_only")


def join_underserved(staged: Staged) -> DataFrame:
    return enrich.join_underserved(staged.roster, staged.underserved).select(
        "bene_mbi_id", "file_name", "underserved_file_name", *L.UNDERSERVED_VALUES)


def join_turnover(staged: Staged) -> DataFrame:
    latest = selection.latest_turnover(staged.turnover, staged.calendar)
    return enrich.join_turnover(staged.roster, latest).select(
        "bene_mbi_id", "file_name", *L.TURNOVER_REASONS)


VERSION_COLUMNS = ["bene_mbi_id", "enroll_month", "performance_year", "file_period", "iteration",
                   "file_name", "month_number", "enroll_flag", "priority", "row_number"]


def _roster_versions(staged: Staged) -> DataFrame:
    months = versions.enrollment_months(staged.roster.select(*core.VERSION_KEYS), staged.calendar)
    return versions.rank_versions(months, versions.narrow_order())


def rank_month_versions(staged: Staged) -> DataFrame:
    """All versions of each beneficiary-month from the roster, numbered by precedence."""
    return _roster_versions(staged).select(*VERSION_COLUMNS)


def best_priority_per_month(staged: Staged) -> DataFrame:
    """Best period received per performance year and month, null months included."""
    months = versions.enrollment_months(staged.roster, staged.calendar)
    return versions.best_priority_per_month(months)


def join_best_priority(staged: Staged) -> DataFrame:
    best = versions.best_priority_from_periods(staged.roster_any_layout, staged.calendar)
    return versions.join_best_priority(rank_month_versions(staged), best).select(
        *VERSION_COLUMNS, "min_priority")


def authoritative_filter(staged: Staged) -> DataFrame:
    """First-ranked versions from the best period received, flags 0 and null kept."""
    return core.authoritative_months(staged).select(
        "bene_mbi_id", "enroll_month", "file_name", "performance_year", "file_period",
        "priority", "enroll_flag")


def enrolled_filter(staged: Staged) -> DataFrame:
    return versions.enrolled(authoritative_filter(staged)).select(
        "bene_mbi_id", "enroll_month", "file_name")


def coverage_bounds(staged: Staged) -> DataFrame:
    return enrolled_filter(staged).select(
        "bene_mbi_id", F.col("enroll_month").alias("enrollment_start_date"),
        month_end("enroll_month").alias("enrollment_end_date"))


def member_month_keys(staged: Staged) -> DataFrame:
    return enrolled_filter(staged).select(
        "bene_mbi_id", "enroll_month", year_month_key("enroll_month").alias("year_month"))

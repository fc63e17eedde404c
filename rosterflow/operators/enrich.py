"""Left joins that enrich roster rows with calendar and side-table data.

All joins are left outer equi-joins, so a roster row is never lost and null keys never match.
Side tables join on ``(bene_mbi_id, file_period, performance_year)`` with the iteration left
out, so every issue of a period's side table attaches to every issue of its roster: repeats and
re-issues multiply rows on purpose.  Turnover joins on ``(bene_mbi_id, performance_year)``.

The calendar is 8 rows per performance year, a bound fixed by its parameters, so it is
broadcast; side tables grow with the data and are shuffle-joined on the beneficiary id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.sources.calendar import calendar_keys
from rosterflow.sources.layouts import TURNOVER_REASONS, UNDERSERVED_VALUES

PERIOD_KEYS = ["bene_mbi_id", "file_period", "performance_year"]
CALENDAR_ADDED = ["report_year", "period_start_date", "period_end_date", "priority", "alr_file_type"]


def join_calendar(df: DataFrame, calendar: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Attach calendar columns where the text year and the period match exactly."""
    cal = calendar_keys(calendar).select("performance_year", "file_period",
                                         *(columns or CALENDAR_ADDED))
    return df.join(F.broadcast(cal), ["performance_year", "file_period"], "left")


def practice_choices(top_practice: DataFrame, top_clinician: DataFrame) -> DataFrame:
    """Each delivery's top practice with every top clinician of that same practice.

    Joining the two side tables first (on beneficiary, period, year and practice, iteration not
    compared) gives exactly the rows that attaching the practice and then the clinician to the
    roster would give, with one roster join instead of two.
    """
    tp = top_practice.select(
        *PERIOD_KEYS,
        F.col("iteration").alias("practice_iteration"),
        F.col("master_id").alias("top_tin"),
        F.col("b_em_line_cnt_t").alias("tin_em_count"),
    )
    tc = top_clinician.select(
        *PERIOD_KEYS,
        F.col("master_id").alias("top_tin"),
        F.col("iteration").alias("clinician_iteration"),
        F.col("npi_used").alias("top_npi"),
        F.col("pcs_count").alias("npi_em_count"),
    )
    return tp.join(tc, PERIOD_KEYS + ["top_tin"], "left")


def join_top_practice(roster: DataFrame, top_practice: DataFrame) -> DataFrame:
    tp = top_practice.select(
        *PERIOD_KEYS,
        F.col("iteration").alias("practice_iteration"),
        F.col("master_id").alias("top_tin"),
        F.col("b_em_line_cnt_t").alias("tin_em_count"),
    )
    return roster.join(tp, PERIOD_KEYS, "left")


def join_top_clinician(with_practice: DataFrame, top_clinician: DataFrame) -> DataFrame:
    """Attach the top clinician of the row's top practice; no practice means no clinician."""
    tc = top_clinician.select(
        *PERIOD_KEYS,
        F.col("master_id").alias("top_tin"),
        F.col("iteration").alias("clinician_iteration"),
        F.col("npi_used").alias("top_npi"),
        F.col("pcs_count").alias("npi_em_count"),
    )
    return with_practice.join(tc, PERIOD_KEYS + ["top_tin"], "left")


def voluntary_side(voluntary: DataFrame) -> DataFrame:
    return voluntary.select(
        *PERIOD_KEYS,
        F.col("iteration").alias("voluntary_iteration"),
        F.col("file_name").alias("voluntary_file_name"),
        "va_selection_only",
    )


def underserved_side(underserved: DataFrame) -> DataFrame:
    return underserved.select(
        *PERIOD_KEYS,
        F.col("iteration").alias("underserved_iteration"),
        F.col("file_name").alias("underserved_file_name"),
        *UNDERSERVED_VALUES,
    )


def turnover_side(latest: DataFrame) -> DataFrame:
    return latest.select(
        "bene_mbi_id", "performance_year",
        F.array(*[F.col(r) for r in TURNOVER_REASONS]).alias("turnover_reasons"),
    )


def join_voluntary(roster: DataFrame, voluntary: DataFrame) -> DataFrame:
    return roster.join(voluntary_side(voluntary), PERIOD_KEYS, "left")


def join_underserved(roster: DataFrame, underserved: DataFrame) -> DataFrame:
    return roster.join(underserved_side(underserved), PERIOD_KEYS, "left")


def join_turnover(roster: DataFrame, latest: DataFrame) -> DataFrame:
    """Attach the year's latest turnover reasons to every roster row of beneficiary and year."""
    return roster.join(latest.select("bene_mbi_id", "performance_year", *TURNOVER_REASONS),
                       ["bene_mbi_id", "performance_year"], "left")

"""Per-delivery winners picked from the side tables.

Each pick is a ``row_number`` window filtered to 1.  Spark plans that as a ``WindowGroupLimit``
that drops losers before sorting whole groups, and every partition key starts with the
beneficiary id, so the work spreads over beneficiaries; a hot practice never forms a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.sources.layouts import TURNOVER_REASONS

DELIVERY_KEYS = ["bene_mbi_id", "file_period", "performance_year", "iteration"]


def first_per_group(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """The first row of each group of ``keys`` by ``order`` (null keys form their own groups)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def top_practice(practice_visits: DataFrame) -> DataFrame:
    """Practice with most E&M lines per beneficiary and delivery.

    Null counts rank last; ties go to the smallest ``master_id`` (null last), then the larger
    ``file_name``.  A repeated raw row is one candidate, not a summed count.
    """
    picked = first_per_group(
        practice_visits.select(*DELIVERY_KEYS, "master_id", "b_em_line_cnt_t", "file_name"),
        DELIVERY_KEYS,
        [F.desc_nulls_last("b_em_line_cnt_t"), F.asc_nulls_last("master_id"),
         F.desc_nulls_last("file_name")],
    )
    return picked.select("bene_mbi_id", "performance_year", "file_period", "iteration",
                         "master_id", "b_em_line_cnt_t", "file_name")


def top_clinician(clinician_visits: DataFrame) -> DataFrame:
    """Clinician with most primary-care services per beneficiary, delivery and practice.

    Null counts rank last; ties go to the smallest ``npi_used`` (null last), then the larger
    ``file_name``.
    """
    keys = DELIVERY_KEYS + ["master_id"]
    picked = first_per_group(
        clinician_visits.select(*keys, "npi_used", "pcs_count", "file_name"),
        keys,
        [F.desc_nulls_last("pcs_count"), F.asc_nulls_last("npi_used"),
         F.desc_nulls_last("file_name")],
    )
    return picked.select("bene_mbi_id", "performance_year", "file_period", "iteration",
                         "master_id", "npi_used", "pcs_count")


def turnover_with_priority(turnover: DataFrame, calendar: DataFrame) -> DataFrame:
    """Staged turnover rows with the priority of their report period (null if unknown)."""
    from rosterflow.operators.enrich import join_calendar

    return join_calendar(turnover, calendar, columns=["priority"])


def latest_turnover(turnover: DataFrame, calendar: DataFrame) -> DataFrame:
    """Latest turnover record per beneficiary and performance year.

    Order: best priority, newest iteration (as text), then period and file name descending,
    then the reasons descending; nulls last everywhere, so a known period beats an unknown one.
    """
    ranked = turnover_with_priority(
        turnover.select("bene_mbi_id", "performance_year", "file_period", "iteration",
                        "file_name", *TURNOVER_REASONS),
        calendar,
    )
    picked = first_per_group(
        ranked,
        ["bene_mbi_id", "performance_year"],
        [F.asc_nulls_last("priority"), F.desc_nulls_last("iteration"),
         F.desc_nulls_last("file_period"), F.desc_nulls_last("file_name")]
        + [F.desc_nulls_last(r) for r in TURNOVER_REASONS],
    )
    return picked.select("bene_mbi_id", "performance_year", "file_period", "iteration",
                         *TURNOVER_REASONS)

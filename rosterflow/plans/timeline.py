"""Enrollment after every delivery, worked out in one pass.

A version of a beneficiary-month can only lose ground as deliveries arrive: to a version that ranks before it, or
to a better period for its performance year and month, which may not even list the beneficiary.  So each version is
in force from its own delivery up to the first one that beats it, or never.  The state after any delivery is the
versions in force at that time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.operators import versions
from rosterflow.operators.enrich import join_calendar
from rosterflow.plans import core

# Report files are applied in this order, each column as text.
APPLY_ORDER = ["performance_year", "file_period", "iteration", "file_name"]


def _delivery():
    return F.struct(*APPLY_ORDER)


def _beaten_periods(files: DataFrame, calendar: DataFrame) -> DataFrame:
    """For each performance year, month and priority received, the first delivery of a better period.

    At most twelve rows per calendar period.
    """
    dated = join_calendar(files, calendar, columns=["period_start_date", "priority"])
    months = versions.date_months(dated.where("period_start_date is not null").select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_number")))
    first = months.groupBy("performance_year", "enroll_month", "priority").agg(F.min(_delivery()).alias("_first"))
    better = (Window.partitionBy("performance_year", "enroll_month").orderBy("priority")
              .rangeBetween(Window.unboundedPreceding, -1))
    return first.select("performance_year", "enroll_month", "priority", F.min("_first").over(better).alias("_better"))


def versions_in_force(staged: core.Staged) -> DataFrame:
    """Every version that is ever the valid one of its beneficiary-month, and for how long.

    Columns: bene_mbi_id, enroll_month, enroll_flag, file_name, ``since``, its own delivery, and ``until``, the first
    delivery after which it is no longer valid, null if it still is.  Deliveries are structs of their year, period,
    issue and file name, which compare in the order of application.  Rows without a file name belong to none.
    """
    rows = core.version_rows(staged).where("file_name is not null")
    months = versions.enrollment_months(rows, staged.calendar).where("enroll_month is not null")
    ranked = versions.rank_versions(months, versions.narrow_order())
    # Rows of one file arrive together, so a range takes them all in.
    arrival = Window.partitionBy(*versions.MONTH_KEYS).orderBy(*APPLY_ORDER)
    so_far = arrival.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    leading = ranked.withColumn("_best", F.min("row_number").over(so_far)).where("row_number = _best")
    leading = leading.withColumn("_next", F.lead(_delivery()).over(arrival))
    files = staged.roster_any_layout.select(*APPLY_ORDER).where("file_name is not null").distinct()
    beaten = F.broadcast(_beaten_periods(files, staged.calendar))
    held = leading.join(beaten, ["performance_year", "enroll_month", "priority"]).select(
        *versions.MONTH_KEYS, "enroll_flag", "file_name", _delivery().alias("since"),
        F.least("_next", "_better").alias("until"))
    return held.where("until is null or until > since")


def delivery_numbers(staged: core.Staged) -> DataFrame:
    """Every roster file with its place in the order of application, from 1."""
    files = staged.roster_any_layout.select(*APPLY_ORDER).where("file_name is not null").distinct()
    return files.select(F.row_number().over(Window.orderBy(*APPLY_ORDER)).alias("delivery_number"), "file_name")


def enrollment_by_delivery(staged: core.Staged) -> DataFrame:
    """Per month, how many enrolled months each report file held when it was the latest one applied."""
    held = versions.enrolled(versions_in_force(staged)).groupBy("file_name", "enroll_month").agg(
        F.count(F.lit(1)).alias("enrolled_months"))
    return delivery_numbers(staged).join(held, "file_name").select(
        "delivery_number", "file_name", "enroll_month", "enrolled_months")

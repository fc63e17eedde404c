"""The reporting calendar: each report period's window, report year, type and priority.

For performance year Y there are eight periods.  A lower priority is the better period.

=============  ==========  ===========================  ========
period         type        window                       priority
=============  ==========  ===========================  ========
Y{Y-3}..Y{Y-1} benchmark   Jan 1 to Dec 31 of that year 1
{Y}Q4          quarterly   Jan 1 Y to Dec 31 Y          2
{Y}Q3          quarterly   Oct 1 Y-1 to Sep 30 Y        3
{Y}Q2          quarterly   Jul 1 Y-1 to Jun 30 Y        4
{Y}Q1          quarterly   Apr 1 Y-1 to Mar 31 Y        5
Y{Y}           initial     Oct 1 Y-2 to Sep 30 Y-1      6
=============  ==========  ===========================  ========

Benchmark rows report on their own year; the others report on Y.  The published calendar
starts performance year 2026's ``Y2025`` benchmark on 2024-01-01 rather than 2025-01-01; the
override keeps that by default so results agree with it, and can be switched off.

The calendar is generated from ``spark.range`` over the years, so its size is 8 rows per
year: a proven bound that makes it safe to broadcast into every join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FIRST_YEAR = 2016
LAST_YEAR = 2026

# Published exception: (performance_year, file_period) -> period_start_date.
START_OVERRIDES = {(2026, "Y2025"): "2024-01-01"}

CALENDAR_COLUMNS = [
    "performance_year", "report_year", "file_period", "period_start_date",
    "period_end_date", "priority", "file_type",
]


def period_calendar(
    spark: SparkSession,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    apply_override: bool = True,
) -> DataFrame:
    """Eight periods per performance year from ``first_year`` to ``last_year`` inclusive."""
    y = F.col("id").cast("int")

    def period(report_year, file_period, start_year, start_month, priority, file_type):
        start = F.make_date(start_year, F.lit(start_month), F.lit(1))
        return F.struct(
            report_year.alias("report_year"),
            file_period.alias("file_period"),
            start.alias("period_start_date"),
            F.date_sub(F.add_months(start, 12), 1).alias("period_end_date"),
            F.lit(priority).alias("priority"),
            F.lit(file_type).alias("file_type"),
        )

    def quarter(q, start_year, start_month, priority):
        return period(y, F.concat(y.cast("string"), F.lit(f"Q{q}")), start_year, start_month,
                      priority, "quarterly")

    periods = F.array(
        *[period(y - k, F.concat(F.lit("Y"), (y - k).cast("string")), y - k, 1, 1, "benchmark")
          for k in (3, 2, 1)],
        quarter(4, y, 1, 2),
        quarter(3, y - 1, 10, 3),
        quarter(2, y - 1, 7, 4),
        quarter(1, y - 1, 4, 5),
        period(y, F.concat(F.lit("Y"), y.cast("string")), y - 2, 10, 6, "initial"),
    )
    cal = (
        spark.range(first_year, last_year + 1, numPartitions=1)
        .select(y.alias("performance_year"), F.inline(periods))
    )
    if apply_override:
        start = F.col("period_start_date")
        for (year, file_period), new_start in START_OVERRIDES.items():
            hit = (F.col("performance_year") == year) & (F.col("file_period") == file_period)
            start = F.when(hit, F.to_date(F.lit(new_start))).otherwise(start)
        cal = cal.withColumn("period_start_date", start)
    return cal.select(*CALENDAR_COLUMNS)


def calendar_keys(calendar: DataFrame) -> DataFrame:
    """The calendar keyed by text year and period, as report rows carry them."""
    return calendar.select(
        F.col("performance_year").cast("string").alias("performance_year"),
        "file_period",
        "report_year",
        "period_start_date",
        "period_end_date",
        "priority",
        F.col("file_type").alias("alr_file_type"),
    )

"""Delivery tags derived from a report file name.

A report file is named ``P.<aco>.ACO.<type>.[<period>.]D<yy>9999.T<n>_1-<table>.csv``.
The initial report of a performance year omits the period token, so its fifth token starts
with ``D``; every other report carries the period there.  All tags are text and nothing is
trimmed or validated: a name with fewer tokens gives empty tags, and a null name gives nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG_COLUMNS = ("file_type", "file_period", "performance_year", "iteration")

# Century prefix the reports leave out of their two-digit years.
CENTURY = "20"


def _token(file_name: Column, n: int) -> Column:
    return F.split_part(file_name, F.lit("."), F.lit(n))


def delivery_tags(file_name: Column | str = "file_name") -> list[Column]:
    """Four text columns ``file_type, file_period, performance_year, iteration``."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    t4, t5, t6, t7 = (_token(name, n) for n in (4, 5, 6, 7))
    short_form = t5.startswith("D")
    year_from_t5 = F.concat(F.lit(CENTURY), F.substring(t5, 2, 2))
    year_from_t6 = F.concat(F.lit(CENTURY), F.substring(t6, 2, 2))
    return [
        t4.alias("file_type"),
        F.when(short_form, F.concat(F.lit("Y"), year_from_t5)).otherwise(t5).alias("file_period"),
        F.when(short_form, year_from_t5).otherwise(year_from_t6).alias("performance_year"),
        F.when(short_form, t6).otherwise(t7).alias("iteration"),
    ]


def delivery_tags_sql(file_name: str = "file_name") -> list[str]:
    """The four tags as SQL expressions, for typing a table in one ``selectExpr`` call."""
    n = "`" + file_name + "`"
    t = {i: f"split_part({n}, '.', {i})" for i in (4, 5, 6, 7)}
    short = f"startswith({t[5]}, 'D')"
    y5 = f"concat('{CENTURY}', substring({t[5]}, 2, 2))"
    y6 = f"concat('{CENTURY}', substring({t[6]}, 2, 2))"
    return [
        f"{t[4]} AS file_type",
        f"CASE WHEN {short} THEN concat('Y', {y5}) ELSE {t[5]} END AS file_period",
        f"CASE WHEN {short} THEN {y5} ELSE {y6} END AS performance_year",
        f"CASE WHEN {short} THEN {t[6]} ELSE {t[7]} END AS iteration",
    ]


def delivery_stem(file_name: Column | str = "file_name") -> Column:
    """The file name without its ``_1-<table>.csv`` suffix: one delivery across all six tables."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_replace(name, r"_[0-9]+-[0-9]+\.csv$", "")

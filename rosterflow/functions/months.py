"""Month arithmetic on dates: month bounds, year-month keys and age."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_of_window(period_start: Column | str, month_number: Column | str) -> Column:
    """First day of the month ``month_number - 1`` months after the window start."""
    return F.trunc(F.add_months(_col(period_start), _col(month_number) - 1), "month")


def month_start(d: Column | str) -> Column:
    return F.trunc(_col(d), "month")


def month_end(d: Column | str) -> Column:
    return F.last_day(_col(d))


def year_month_key(d: Column | str) -> Column:
    """Six-character ``YYYYMM`` key of a date."""
    return F.date_format(_col(d), "yyyyMM")


def completed_years(birth: Column | str, on: Column | str) -> Column:
    """Whole years completed from ``birth`` to ``on`` (null if either is null)."""
    b, o = _col(birth), _col(on)
    before_birthday = (F.month(o) < F.month(b)) | (
        (F.month(o) == F.month(b)) & (F.dayofmonth(o) < F.dayofmonth(b))
    )
    return (F.year(o) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")

"""Typing rules for report text.

* Dates: ``MM/DD/YYYY`` with two-digit month and day, then ISO ``YYYY-MM-DD``, then ISO
  ``YYYY-MM-DD HH:MM:SS`` keeping the date.  Anything else, impossible dates included, is null.
* Scores: fixed-point ``decimal(38, scale)``, halves rounded away from zero.  Text that is not a
  number fails the job (ANSI cast), so bad input never silently turns into null.
* Integers: the integer the text states; decimal text is rounded half away from zero.  Other
  text fails the job.

Each rule also has a ``*_fails`` predicate that flags the text a rule rejects, for jobs that
quarantine bad rows instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Forms a date column can be declared in: a regular expression guarding each Spark datetime pattern.
DATE_FORMS = {
    "MM/DD/YYYY": (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy"),
    "YYYYMMDD": (r"^[0-9]{8}$", "yyyyMMdd"),
    "YYYY-MM-DD": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    "YYYY-MM-DD HH:MI:SS": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss"),
}
REPORT_DATE_FORM = "MM/DD/YYYY"

SCORE_SCALE = 2
# Wide enough for every int value plus the fractional digits the reports carry.
_INT_STAGING_TYPE = DecimalType(38, 18)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


# SQL forms of the rules, used to type wide tables in one ``selectExpr`` call.

def date_sql(name: str, form: str = REPORT_DATE_FORM) -> str:
    """Date in the column's declared form, else in an ISO form."""
    c = _quoted(name)
    (p2, f2), (pt, ft) = DATE_FORMS["YYYY-MM-DD"], DATE_FORMS["YYYY-MM-DD HH:MI:SS"]
    p1, f1 = (p2, f2) if form == "YYYY-MM-DD HH:MI:SS" else DATE_FORMS[form]
    return (f"CASE WHEN {c} RLIKE '{p1}' THEN try_to_date({c}, '{f1}') "
            f"WHEN {c} RLIKE '{p2}' THEN try_to_date({c}, '{f2}') "
            f"WHEN {c} RLIKE '{pt}' THEN to_date(try_to_timestamp({c}, '{ft}')) END")


def score_sql(name: str, scale: int = SCORE_SCALE) -> str:
    return f"CAST({_quoted(name)} AS DECIMAL(38, {scale}))"


def int_sql(name: str) -> str:
    """Plain integer text takes the cheap cast; decimal text falls back to rounding."""
    c = _quoted(name)
    return (f"coalesce(try_cast({c} AS INT), "
            f"CAST(round(CAST({c} AS DECIMAL(38, 18)), 0) AS INT))")


def parse_report_date(text: Column | str) -> Column:
    """Date from report text by the accepted forms, null when no form fits."""
    t = _col(text)
    (p1, f1), (p2, f2), (pt, ft) = (DATE_FORMS[x] for x in (REPORT_DATE_FORM, "YYYY-MM-DD", "YYYY-MM-DD HH:MI:SS"))
    return (
        F.when(t.rlike(p1), F.try_to_date(t, f1))
        .when(t.rlike(p2), F.try_to_date(t, f2))
        .when(t.rlike(pt), F.to_date(F.try_to_timestamp(t, F.lit(ft))))
        .cast("date")
    )


def to_score(text: Column | str, scale: int = SCORE_SCALE) -> Column:
    """Fixed-point score; a non-numeric text raises at run time."""
    return _col(text).cast(DecimalType(38, scale))


def to_report_int(text: Column | str) -> Column:
    """Integer from text, rounding decimal text half away from zero; bad text raises."""
    return F.round(_col(text).cast(_INT_STAGING_TYPE), 0).cast("int")


def date_fails(text: Column | str) -> Column:
    """True where the text is present but no accepted date form reads it."""
    t = _col(text)
    return t.isNotNull() & parse_report_date(t).isNull()


def score_fails(text: Column | str, scale: int = SCORE_SCALE) -> Column:
    """True where the text is present but is not a number that fits the score type."""
    t = _col(text)
    return t.isNotNull() & t.try_cast(DecimalType(38, scale)).isNull()


def int_fails(text: Column | str) -> Column:
    """True where the text is present but does not state an int (after rounding)."""
    t = _col(text)
    rounded = F.round(t.try_cast(_INT_STAGING_TYPE), 0)
    in_range = rounded.between(-(2**31), 2**31 - 1)
    return t.isNotNull() & ~F.coalesce(in_range, F.lit(False))

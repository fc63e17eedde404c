"""Beneficiary-month versions: unpivot, dating, ranking and the authoritative-row tests.

A roster row lists twelve monthly flags; flag ``i`` is the i-th month of its delivery's
reporting window.  Several deliveries describe the same month, so every beneficiary-month has
versions.  They are ranked by: earliest performance year, then best period (lowest priority),
then newest issue (iteration descending as text), then file name descending and month number.
The first-ranked version is authoritative only if its period is the best one received for that
performance year and month across all beneficiaries; otherwise the month drops out, with no
fallback to the next version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.months import month_of_window
from rosterflow.operators.enrich import join_calendar
from rosterflow.sources.layouts import UNDERSERVED_VALUES

MONTH_KEYS = ["bene_mbi_id", "enroll_month"]
FINGERPRINT = "_roster_fingerprint"

def roster_order() -> list[Column]:
    """Ranking of versions by their roster row; nulls last in every key."""
    return [
    F.asc_nulls_last("performance_year"),
    F.asc_nulls_last("priority"),
    F.desc_nulls_last("iteration"),
    F.desc_nulls_last("file_name"),
    F.asc_nulls_last("month_number"),
    ]


def side_order() -> list[Column]:
    """Among versions of one roster row, the side-table rows multiplied by the joins."""
    return [
    F.desc_nulls_last("practice_iteration"),
    F.desc_nulls_last("clinician_iteration"),
    F.desc_nulls_last("voluntary_iteration"),
    F.desc_nulls_last("underserved_iteration"),
    F.asc_nulls_last("va_selection_only"),
    ] + [F.asc_nulls_last(c) for c in UNDERSERVED_VALUES]


def conflict_order() -> list[Column]:
    """Two different rows for one beneficiary in one roster file would otherwise tie; prefer an
    enrolled flag, then a content fingerprint, so every run picks the same row."""
    return [F.desc_nulls_last("enroll_flag"), F.asc_nulls_last(FINGERPRINT)]


def narrow_order() -> list[Column]:
    """Ranking for results of few columns: rows that still tie agree in all of them."""
    return roster_order() + [F.desc_nulls_last("enroll_flag")]


# Delivery tags, which a partitioned store returns in another place than staging does.
TAG_COLUMNS = ("file_type", "file_period", "performance_year", "iteration")
ARRAY_COLUMNS = ("enroll_flags", "hcc_flags", "monthly_risk_scores", "segment_scores")
NULL_MARK = "~"


def fingerprint_sql(columns: list[str], of: str = "", outside: tuple[str, ...] = ()) -> str:
    """md5 of the row written as text with a mark for nulls.

    Text forms of strings, integers, two-decimal numbers and dates, and md5 itself, are the same
    in most SQL engines, so any engine can reproduce the order this fingerprint gives.  Columns may be fields
    of a struct named by ``of``, but for those ``outside`` it.
    """
    parts = []
    for c in columns:
        value = f"{of}.`{c}`" if of and c not in outside else f"`{c}`"
        if c in ARRAY_COLUMNS:
            parts.append(f"array_join(transform({value}, x -> coalesce(CAST(x AS STRING), "
                         f"'{NULL_MARK}')), ',')")
        else:
            parts.append(f"coalesce(CAST({value} AS STRING), '{NULL_MARK}')")
    return f"md5(concat_ws('|', {', '.join(parts)}))"


def _fingerprint_columns(roster: DataFrame) -> list[str]:
    """All columns, delivery tags last, so a row read back from a store partitioned by them keeps its fingerprint."""
    return ([c for c in roster.columns if c not in TAG_COLUMNS]
            + [c for c in TAG_COLUMNS if c in roster.columns])


def with_fingerprint(roster: DataFrame) -> DataFrame:
    """Add a fingerprint of the whole staged roster row, used only to order conflicting rows."""
    return roster.withColumn(FINGERPRINT, F.expr(fingerprint_sql(_fingerprint_columns(roster))))


#: Tells roster rows apart by their whole content.
ROW_KEY = [FINGERPRINT, "_roster_hash"]


def with_row_key(roster: DataFrame) -> DataFrame:
    """Add the fingerprint and a second hash of the whole row.

    The fingerprint reads ``a|b, c`` and ``a, b|c`` alike; the hash, which takes column by column, doesn't.
    """
    return with_fingerprint(roster).withColumn(ROW_KEY[1], F.xxhash64(*roster.columns))


def keyed_rows(keyed: DataFrame) -> DataFrame:
    """Each distinct roster row once, its columns as ``_row``, by beneficiary and row key.

    Rows that are partitioned by beneficiary stay where they are, in the order in which a join by these keys reads them.
    """
    keys = ["bene_mbi_id", *ROW_KEY]
    others = [c for c in keyed.columns if c not in keys and c != "enroll_flags"]
    return keyed.groupBy(*keys).agg(F.first(F.struct(*others)).alias("_row"))


FILE_ROW = ("bene_mbi_id", "file_name")


def with_roster_columns(months: DataFrame, roster: DataFrame) -> DataFrame:
    """Attach all columns of the roster row that each chosen beneficiary-month comes from.

    Roster rows are shuffled once, exact copies combined before, and meet the months as one row per beneficiary
    and file.  Where that holds several rows, the row with the month's flag and the least fingerprint is taken, as
    :func:`conflict_order` ranks them; fingerprints are computed for such rows only.
    """
    others = [c for c in roster.columns if c not in FILE_ROW]
    listed = roster.where("file_name is not null").groupBy(*FILE_ROW).agg(
        F.collect_set(F.struct(*others)).alias("_rows"))
    own = months.select(*[c for c in months.columns if c in FILE_ROW or c not in others]).repartition(*FILE_ROW)
    fingerprint = fingerprint_sql(_fingerprint_columns(roster), "r", FILE_ROW)
    row = F.expr(f"""CASE WHEN size(_rows) = 1 THEN _rows[0] ELSE array_min(transform(
        filter(_rows, r -> r.enroll_flags[month_number - 1] <=> enroll_flag),
        r -> struct({fingerprint} AS mark, r AS whole))).whole END""")
    return own.join(listed, list(FILE_ROW)).withColumn("_row", row).drop("_rows").select("*", "_row.*").drop("_row")


def unpivot_months(roster: DataFrame) -> DataFrame:
    """Twelve rows per roster row: ``month_number`` 1-12 and its ``enroll_flag`` (nulls kept)."""
    others = [c for c in roster.columns if c != "enroll_flags"]
    return roster.select(*others, F.posexplode("enroll_flags").alias("_pos", "enroll_flag")) \
        .withColumn("month_number", (F.col("_pos") + 1).cast("int")).drop("_pos")


def date_months(months: DataFrame) -> DataFrame:
    """``enroll_month``: the month ``month_number - 1`` after the window start (null if none)."""
    return months.withColumn("enroll_month",
                             month_of_window("period_start_date", "month_number"))


def enrollment_months(roster: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar-joined, unpivoted and dated roster rows."""
    return date_months(unpivot_months(join_calendar(roster, calendar)))


def rank_versions(months: DataFrame, order: list[Column]) -> DataFrame:
    """``row_number`` of each version within its beneficiary-month (null month is one group)."""
    w = Window.partitionBy(*MONTH_KEYS).orderBy(*order)
    return months.withColumn("row_number", F.row_number().over(w).cast("long"))


def first_versions(months: DataFrame, order: list[Column]) -> DataFrame:
    """Only the first-ranked version of each beneficiary-month, as ``row_number`` 1."""
    return rank_versions(months, order).where(F.col("row_number") == 1)


def best_priority_per_month(versions: DataFrame) -> DataFrame:
    """Smallest priority per performance year and month over all versions."""
    return versions.groupBy("performance_year", "enroll_month").agg(
        F.min("priority").alias("min_priority"))


def received_periods(roster: DataFrame) -> DataFrame:
    """Distinct (performance_year, file_period) received, aggregated map-side first."""
    return roster.select("performance_year", "file_period").distinct()


def best_priority_from_periods(roster: DataFrame, calendar: DataFrame) -> DataFrame:
    """The same result as :func:`best_priority_per_month` from the received periods alone.

    Every roster row yields all twelve months of its period and the left joins never drop a
    row, so the (year, month, priority) combinations of the versions are exactly those of the
    distinct received periods expanded to twelve months.  That skips re-reading the versions.
    Output rows have non-null months only, at most twelve per calendar row.
    """
    periods = join_calendar(received_periods(roster), calendar,
                            columns=["period_start_date", "priority"])
    months = periods.where(F.col("period_start_date").isNotNull()).select(
        "performance_year", "priority",
        F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_number"),
        "period_start_date",
    )
    return date_months(months).groupBy("performance_year", "enroll_month").agg(
        F.min("priority").alias("min_priority"))


def join_best_priority(versions: DataFrame, best: DataFrame) -> DataFrame:
    """Attach ``min_priority`` of the version's year and month (null for a null month)."""
    return versions.join(F.broadcast(best), ["performance_year", "enroll_month"], "left")


def authoritative(first: DataFrame, best: DataFrame) -> DataFrame:
    """First-ranked versions whose priority is the best received for their year and month.

    ``best`` holds at most twelve rows per calendar period, so it is broadcast; the semi join
    drops null months and priorities because null never equals.
    """
    keys = best.select("performance_year", "enroll_month",
                       F.col("min_priority").alias("priority"))
    return first.join(F.broadcast(keys), ["performance_year", "enroll_month", "priority"],
                      "left_semi")


def enrolled(current: DataFrame) -> DataFrame:
    """Months whose authoritative flag marks enrollment (flag above 0)."""
    return current.where(F.col("enroll_flag") > 0)

"""Data-quality checks on the raw report tables and on the precedence rules.

Raw report files are dirty: rows load twice, one file can list a beneficiary twice with
different values, dates come in several forms, and some files name periods the calendar does
not know.  These checks make each of those visible, per table and file, without changing what
the enrollment job computes.  All are grouped aggregates with map-side combining, so a file
loaded many times over is pre-counted in every task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.functions import casting
from rosterflow.functions.deliveries import delivery_tags
from rosterflow.operators import staging, versions
from rosterflow.plans import core
from rosterflow.plans.core import Staged
from rosterflow.sources import layouts as L
from rosterflow.sources.calendar import calendar_keys

SIDE_TABLES = [L.PRACTICE_VISITS, L.CLINICIAN_VISITS, L.TURNOVER, L.VOLUNTARY, L.UNDERSERVED]
PERSON_TABLES = [L.ROSTER] + SIDE_TABLES[:-1]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def raw_schema_check(spark: SparkSession, raw: dict[str, DataFrame]) -> DataFrame:
    """Each raw table's columns against its layout, names compared without case."""
    rows = []
    for name in L.TABLE_NAMES:
        expected = [c.lower() for c in L.columns_of(name)]
        present = [c.lower() for c in raw[name].columns]
        rows.append((name, len(expected), sorted(set(expected) - set(present)),
                     sorted(set(present) - set(expected))))
    return spark.createDataFrame(
        rows, "table_name string, expected_columns int, missing_columns array<string>, "
              "extra_columns array<string>")


def _failures(raw: DataFrame, table: str, checks: list[tuple[str, object]]) -> DataFrame:
    """One row per raw row and failing column, from (column, failure predicate) pairs."""
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), bad.alias("_bad"))
        for c, bad in checks
    ])
    return raw.select(
        F.lit(table).alias("table_name"), "file_name", "bene_mbi_id",
        F.inline(F.filter(cells, lambda cell: cell["_bad"])),
    ).drop("_bad")


def _numeric_checks(table: str) -> list[tuple[str, object]]:
    return ([(c, casting.score_fails(c)) for c in L.columns_of(table, L.SCORE)]
            + [(c, casting.int_fails(c)) for c in L.columns_of(table, L.INT)])


def cast_failures(raw: dict[str, DataFrame]) -> DataFrame:
    """Raw cells whose numeric text the score or integer rules reject."""
    return _union([_failures(df, name, _numeric_checks(name)) for name, df in raw.items()
                   if _numeric_checks(name)])


def stage_clean_rows(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Staged tables holding only raw rows without a rejected numeric cell."""
    out = {}
    for name, df in raw.items():
        bad = [pred for _, pred in _numeric_checks(name)]
        clean = df.where(~reduce(lambda a, b: a | b, bad)) if bad else df
        out[name] = staging.STAGERS[name](clean)
    return out


def date_parse_failures(raw: dict[str, DataFrame]) -> DataFrame:
    """Raw date cells that no accepted date form reads."""
    return _union([
        _failures(raw[name], name, [(c, casting.date_fails(c))
                                    for c in ("bene_brth_dt", "bene_death_dt")])
        for name in PERSON_TABLES
    ])


def _per_file(raw: dict[str, DataFrame]) -> DataFrame:
    return _union([
        df.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("bene_mbi_id").alias("beneficiaries"),
        ).select(F.lit(name).alias("table_name"), "file_name", "row_count", "beneficiaries")
        for name, df in raw.items()
    ])


def delivery_inventory(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows and beneficiaries per table and file, with the file's delivery tags."""
    return _per_file(raw).select("table_name", "file_name", *delivery_tags("file_name"),
                                 "row_count", "beneficiaries")


def unknown_period_files(raw: dict[str, DataFrame], calendar: DataFrame) -> DataFrame:
    """Files whose (performance year, period) has no calendar row, with their row counts."""
    files = _per_file(raw).select("table_name", "file_name", *delivery_tags("file_name"),
                                  "row_count")
    known = calendar_keys(calendar).select("performance_year", "file_period")
    return files.join(F.broadcast(known), ["performance_year", "file_period"], "left_anti") \
        .select("table_name", "file_name", "row_count")


def _row_digest(df: DataFrame) -> Column:
    """SHA-256 of a whole row of text.

    Each value comes with its length and nulls have a mark of their own, so only equal rows read alike.  The checks that
    compare whole rows shuffle these 32 bytes in place of some 180 columns.
    """
    cells = [F.concat(F.octet_length(f"`{c}`").cast("string"), F.lit(":"), F.col(f"`{c}`")) for c in df.columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(cell, F.lit("~")) for cell in cells]), 256)).alias("_row_digest")


def duplicate_raw_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Per table and file, rows beyond the first copy of each exact row (null equals null)."""
    frames = []
    for name, df in raw.items():
        copies = df.groupBy("file_name", _row_digest(df)).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        frames.append(copies.groupBy("file_name").agg(
            F.sum(F.col("_n") - 1).alias("duplicate_rows")
        ).select(F.lit(name).alias("table_name"), "file_name", "duplicate_rows"))
    return _union(frames)


ENTITY_KEYS = {
    L.PRACTICE_VISITS: ["master_id"],
    L.CLINICIAN_VISITS: ["master_id", "npi_used"],
}


def conflicting_file_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Entities listed in one file by more than one distinct row.

    An entity is a beneficiary, with the practice and clinician in the visit tables; ``master_id`` and
    ``npi_used`` are null where they are not part of it.
    """
    frames = []
    for name, df in raw.items():
        extra = ENTITY_KEYS.get(name, [])
        entity = ["file_name", "bene_mbi_id", *extra]
        per_entity = df.select(*entity, _row_digest(df)).distinct().groupBy(*entity).agg(
            F.count(F.lit(1)).alias("versions")).where("versions > 1")
        parts = [(F.col(c) if c in extra else F.lit(None).cast("string")).alias(c)
                 for c in ("master_id", "npi_used")]
        frames.append(per_entity.select(F.lit(name).alias("table_name"), "file_name", "bene_mbi_id", *parts,
                                        "versions"))
    return _union(frames)


def orphan_side_rows(staged: Staged) -> DataFrame:
    """Side-table rows whose beneficiary, period and year match no roster row."""
    keys = ["bene_mbi_id", "file_period", "performance_year"]
    roster_keys = staged.roster.select(*keys).distinct()
    sides = {
        L.PRACTICE_VISITS: staged.practice_visits, L.CLINICIAN_VISITS: staged.clinician_visits,
        L.TURNOVER: staged.turnover, L.VOLUNTARY: staged.voluntary,
        L.UNDERSERVED: staged.underserved,
    }
    return _union([
        df.select(*keys, "file_name").join(roster_keys, keys, "left_anti")
        .groupBy("file_name").agg(F.count(F.lit(1)).alias("orphan_rows"))
        .select(F.lit(name).alias("table_name"), "file_name", "orphan_rows")
        for name, df in sides.items()
    ])


def superseded_months_audit(staged: Staged) -> DataFrame:
    """Beneficiary-months whose first-ranked version is not from the best period received."""
    months = versions.enrollment_months(staged.roster.select(*core.VERSION_KEYS), staged.calendar)
    first = versions.first_versions(months, versions.narrow_order())
    best = versions.best_priority_from_periods(staged.roster_any_layout, staged.calendar)
    audited = versions.join_best_priority(first.where(F.col("enroll_month").isNotNull()), best)
    return audited.where(~F.col("priority").eqNullSafe(F.col("min_priority"))).select(
        "bene_mbi_id", "enroll_month", "file_name", "priority", "enroll_flag", "min_priority")


def reissue_differences(staged: Staged) -> DataFrame:
    """Beneficiaries that the issues of one re-issued roster period list differently."""
    listed = staged.roster.where(F.col("file_name").isNotNull()) \
        .select("performance_year", "file_period", "iteration", "bene_mbi_id").distinct()
    period_issues = listed.groupBy("performance_year", "file_period").agg(
        F.sort_array(F.collect_set("iteration")).alias("_all")).where(F.size("_all") > 1)
    per_bene = listed.groupBy("performance_year", "file_period", "bene_mbi_id").agg(
        F.sort_array(F.collect_set("iteration")).alias("iterations"))
    # One row per re-issued period: bounded by the number of deliveries.
    joined = per_bene.join(F.broadcast(period_issues), ["performance_year", "file_period"])
    return joined.where(F.size("iterations") < F.size("_all")).select(
        "performance_year", "file_period", "bene_mbi_id", "iterations",
        F.array_except("_all", "iterations").alias("missing_from"))


def beneficiary_identity_drift(raw: dict[str, DataFrame]) -> DataFrame:
    """Beneficiary ids with more than one (name, sex, birth date) combination across tables."""
    details = _union([
        raw[name].select(
            "bene_mbi_id",
            F.lower(F.trim("bene_1st_name")).alias("first_name"),
            F.lower(F.trim("bene_last_name")).alias("last_name"),
            "bene_sex_cd",
            casting.parse_report_date("bene_brth_dt").alias("birth_date"),
        )
        for name in PERSON_TABLES
    ]).distinct()
    return details.groupBy("bene_mbi_id").agg(F.count(F.lit(1)).alias("variants")) \
        .where("variants > 1")


def turnover_reconciliation(staged: Staged) -> DataFrame:
    """Beneficiaries who left the roster without a reported reason, or are reported gone but still listed.

    A performance year's periods run from its initial report through its four quarters; periods without roster
    rows are skipped.  Each period is compared with the one before it.
    """
    year, period = F.col("performance_year"), F.col("file_period")
    periods = F.array(F.concat(F.lit("Y"), year), *(F.concat(year, F.lit(f"Q{n}")) for n in range(1, 5)))
    keys = ["performance_year", "file_period", "bene_mbi_id"]
    known = F.array_contains(periods, period)
    listed = staged.roster.where(known).select(*keys).distinct()
    # At most five rows for each year.
    order = Window.partitionBy("performance_year").orderBy(F.array_position(periods, period))
    following = (staged.roster.where(known).select("performance_year", "file_period").distinct()
                 .withColumn("next_period", F.lead("file_period").over(order)).where("next_period is not null"))
    before = listed.join(F.broadcast(following), ["performance_year", "file_period"]).select(
        "performance_year", F.col("next_period").alias("file_period"), "bene_mbi_id")
    gone = staged.turnover.where(known & reduce(lambda a, b: a | b, (F.col(c) == 1 for c in L.TURNOVER_REASONS)))
    marks = _union([df.select(*keys, F.lit(mark).alias("mark"))
                    for df, mark in ((listed, "listed"), (before, "before"), (gone, "gone"))])
    was, now, left = (F.bool_or(F.col("mark") == mark) for mark in ("before", "listed", "gone"))
    finding = F.when(now & left, "still_listed").when(was & ~now & ~left, "no_reason")
    return marks.groupBy(*keys).agg(finding.alias("finding")).where("finding is not null")


def delivery_column_drift(raw: dict[str, DataFrame]) -> DataFrame:
    """How far each column of a report file is from the file before it in the same table.

    ``drift`` is half the sum of the differences between the shares that each value, null included, has of the
    rows of the two files.  Values are counted in every task before they are shuffled, and each count then meets
    that of the file before by value, so no file's values are gathered in one place.
    """
    return _union([_column_drift(df).select(F.lit(name).alias("table_name"), "*") for name, df in raw.items()])


def _column_drift(table: DataFrame) -> DataFrame:
    rows = table.where("file_name is not null")
    in_order = Window.orderBy("performance_year", "file_period", "iteration", "file_name")  # one row for each file
    files = (rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows")).select("*", *delivery_tags())
             .select("file_name", "rows", F.lag("file_name").over(in_order).alias("before"),
                     F.lead("file_name").over(in_order).alias("after")))
    cells = F.array(*[F.struct(F.lit(c.lower()).alias("column_name"), F.col(c).alias("value"))
                      for c in table.columns if c.lower() not in ("file_name", "directory_name")])
    counts = rows.select("file_name", F.inline(cells)).groupBy("file_name", "column_name", "value").count()
    share, none = F.col("count") / F.col("rows"), F.lit(0.0)

    def side(file: str, previous: str, own: Column, other: Column) -> Column:
        return F.struct(F.col(file).alias("file_name"), F.col(previous).alias("previous_file"),
                        own.alias("own"), other.alias("other"))

    # Each count stands for its own file and, as the earlier state, for the file after it.
    sides = F.array(side("file_name", "before", share, none), side("after", "file_name", none, share))
    values = (counts.join(files, "file_name").select("column_name", "value", F.inline(sides))
              .where("file_name is not null and previous_file is not null")
              .groupBy("file_name", "previous_file", "column_name", "value")
              .agg(F.sum("own").alias("own"), F.sum("other").alias("other")))
    empty, known = F.col("value").isNull(), F.col("value").isNotNull()
    return values.groupBy("file_name", "previous_file", "column_name").agg(
        F.sum(F.when(empty, F.col("own")).otherwise(0.0)).alias("null_share"),
        F.sum(F.when(empty, F.col("other")).otherwise(0.0)).alias("previous_null_share"),
        F.count_if(known & (F.col("other") == 0)).alias("new_values"),
        F.count_if(known & (F.col("own") == 0)).alias("lost_values"),
        (F.sum(F.abs(F.col("own") - F.col("other"))) / 2).alias("drift"))

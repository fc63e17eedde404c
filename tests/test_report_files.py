"""Report files that no table claims."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rosterflow.plans import steps
from rosterflow.sources import layouts as L
from rosterflow.sources.report_files import check_file_names, read_report_csv


def test_unclaimed_csv_file_raises(spark, scratch):
    os.makedirs(f"{scratch}/2024 reports")
    for name in ("2024 reports/P.D249999_1-1.csv", "notes.txt"):
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as file:
            file.write("bene_mbi_id\n1\n")
    check_file_names(spark, scratch)
    with open(f"{scratch}/roster.csv", "w", encoding="utf-8") as file:
        file.write("bene_mbi_id\n1\n")
    with pytest.raises(ValueError, match="roster.csv"):
        check_file_names(spark, scratch)


def test_each_file_is_bound_by_its_own_first_line(spark, scratch):
    """Columns in any order and case, quoted names, and data that looks like a header."""
    columns = [c for c in L.columns_of(L.VOLUNTARY) if c not in ("file_name", "directory_name")]
    for number, names in enumerate([columns, columns[::-1], [f'"{c.upper()}"' for c in columns]]):
        values = {c: f"{c}{number}" for c in columns} | {"bene_last_name": "bene_mbi_id"}
        with open(f"{scratch}/P.{number}_1-6.csv", "w", encoding="utf-8") as file:
            file.write(",".join(names) + "\n" + ",".join(values[n.strip('"').lower()] for n in names) + "\n")
    rows = {r.file_name: r for r in read_report_csv(spark, scratch, L.VOLUNTARY).collect()}
    assert len(rows) == 3
    for number in range(3):
        row = rows[f"P.{number}_1-6.csv"]
        assert row.bene_mbi_id == f"bene_mbi_id{number}" and row.va_selection_only == f"va_selection_only{number}"
        assert row.bene_last_name == "bene_mbi_id"


def test_month_ordinals_come_from_column_names(spark):
    names = [f"ENROLLFLAG{i}" if i % 2 else f"enrollflag{i}" for i in (12, 3, 1, 7, 10, 2, 4, 5, 6, 8, 9, 11)]
    df = spark.createDataFrame([("1", "f", *[n.lower().removeprefix("enrollflag") for n in names])],
                               ["bene_mbi_id", "file_name", *names]).withColumn("enrollflag3", F.lit(None).cast("string"))
    got = {(r.flag_column, r.month_number, r.enroll_flag) for r in steps.month_ordinals(df).collect()}
    assert got == {(f"enrollflag{i}", i, None if i == 3 else i) for i in range(1, 13)}

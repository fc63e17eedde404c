"""Single-rule cases: file-name tags, date, score and integer typing, month arithmetic."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException, NumberFormatException
from pyspark.sql import functions as F

from rosterflow.functions import casting
from rosterflow.functions.deliveries import delivery_stem, delivery_tags
from rosterflow.functions.months import (
    completed_years, month_end, month_of_window, year_month_key,
)
from rosterflow.sources.calendar import period_calendar


def test_delivery_tags(spark):
    names = [
        ("P.A1.ACO.AALR.D249999.T0000001_1-1.csv",),
        ("P.A1.ACO.AALR.2024Q2.D249999.T0000002_1-4.csv",),
        ("P.A1.ACO.AALR.Y2022.D249999.T0000001_1-2.csv",),
        ("roster.csv",),
        (None,),
    ]
    df = spark.createDataFrame(names, "file_name string")
    got = {r[0]: tuple(r[1:]) for r in df.select("file_name", *delivery_tags()).collect()}
    assert got["P.A1.ACO.AALR.D249999.T0000001_1-1.csv"] == ("AALR", "Y2024", "2024", "T0000001_1-1")
    assert got["P.A1.ACO.AALR.2024Q2.D249999.T0000002_1-4.csv"] == ("AALR", "2024Q2", "2024", "T0000002_1-4")
    assert got["P.A1.ACO.AALR.Y2022.D249999.T0000001_1-2.csv"] == ("AALR", "Y2022", "2024", "T0000001_1-2")
    assert got["roster.csv"] == ("", "", "20", "")
    assert got[None] == (None, None, None, None)


def test_delivery_stem(spark):
    df = spark.createDataFrame([("P.A1.ACO.AALR.2024Q2.D249999.T0000002_1-4.csv",)], "file_name string")
    assert df.select(delivery_stem()).first()[0] == "P.A1.ACO.AALR.2024Q2.D249999.T0000002"


@pytest.mark.parametrize("text,expected", [
    ("03/15/1950", dt.date(1950, 3, 15)),
    ("1950-03-15", dt.date(1950, 3, 15)),
    ("1950-03-15 13:01:02", dt.date(1950, 3, 15)),
    ("3/5/1950", None),
    ("02/30/1950", None),
    ("13/01/1948", None),
    ("00/00/0000", None),
    ("03/15/1950 x", None),
    ("", None),
    (None, None),
])
def test_report_dates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(casting.parse_report_date("t").alias("d"), F.expr(casting.date_sql("t")).alias("s"),
                    casting.date_fails("t").alias("bad")).first()
    assert row.d == expected
    assert row.s == expected
    assert row.bad == (text is not None and expected is None)


@pytest.mark.parametrize("text,expected", [
    ("1.005", Decimal("1.01")), ("-1.005", Decimal("-1.01")), ("1", Decimal("1.00")),
    ("0.4167", Decimal("0.42")),
])
def test_scores(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(casting.to_score("t")).first()[0] == expected
    assert df.select(F.expr(casting.score_sql("t"))).first()[0] == expected
    assert not df.select(casting.score_fails("t")).first()[0]


@pytest.mark.parametrize("text", ["", "x", "1.2.3"])
def test_bad_score_fails_the_job(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(casting.score_fails("t")).first()[0]
    with pytest.raises((NumberFormatException, ArithmeticException, Exception)):
        df.select(casting.to_score("t")).collect()


@pytest.mark.parametrize("text,expected", [
    ("1.0", 1), ("0.75", 1), ("0.49", 0), ("2.5", 3), ("-0.5", -1), ("12", 12), ("12.0", 12),
])
def test_report_ints(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(casting.to_report_int("t")).first()[0] == expected
    assert df.select(F.expr(casting.int_sql("t"))).first()[0] == expected
    assert not df.select(casting.int_fails("t")).first()[0]


@pytest.mark.parametrize("text", ["x", "", "99999999999"])
def test_bad_int_fails_the_job(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(casting.int_fails("t")).first()[0]
    with pytest.raises(Exception):
        df.select(F.expr(casting.int_sql("t"))).collect()


def test_month_functions(spark):
    df = spark.createDataFrame([(dt.date(2023, 4, 1), 11, dt.date(1950, 2, 1))],
                               "start date, n int, birth date")
    row = df.select(
        month_of_window("start", "n").alias("m"),
        month_end(month_of_window("start", "n")).alias("end"),
        year_month_key(month_of_window("start", "n")).alias("key"),
        completed_years("birth", F.lit(dt.date(2024, 2, 1))).alias("age"),
        completed_years("birth", F.lit(dt.date(2024, 1, 31))).alias("age_before"),
    ).first()
    assert row.m == dt.date(2024, 2, 1)
    assert row.end == dt.date(2024, 2, 29)
    assert row.key == "202402"
    assert row.age == 74 and row.age_before == 73


def test_calendar_rule(spark):
    cal = {(r.performance_year, r.file_period): r for r in period_calendar(spark).collect()}
    assert len(cal) == 88
    py24 = {fp: (r.period_start_date, r.period_end_date, r.priority, r.file_type, r.report_year)
            for (py, fp), r in cal.items() if py == 2024}
    assert py24 == {
        "Y2021": (dt.date(2021, 1, 1), dt.date(2021, 12, 31), 1, "benchmark", 2021),
        "Y2022": (dt.date(2022, 1, 1), dt.date(2022, 12, 31), 1, "benchmark", 2022),
        "Y2023": (dt.date(2023, 1, 1), dt.date(2023, 12, 31), 1, "benchmark", 2023),
        "2024Q4": (dt.date(2024, 1, 1), dt.date(2024, 12, 31), 2, "quarterly", 2024),
        "2024Q3": (dt.date(2023, 10, 1), dt.date(2024, 9, 30), 3, "quarterly", 2024),
        "2024Q2": (dt.date(2023, 7, 1), dt.date(2024, 6, 30), 4, "quarterly", 2024),
        "2024Q1": (dt.date(2023, 4, 1), dt.date(2024, 3, 31), 5, "quarterly", 2024),
        "Y2024": (dt.date(2022, 10, 1), dt.date(2023, 9, 30), 6, "initial", 2024),
    }
    assert cal[(2026, "Y2025")].period_start_date == dt.date(2024, 1, 1)
    plain = {(r.performance_year, r.file_period): r
             for r in period_calendar(spark, apply_override=False).collect()}
    assert plain[(2026, "Y2025")].period_start_date == dt.date(2025, 1, 1)

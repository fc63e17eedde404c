"""Staging: type a raw report table and tag each row with its delivery.

Staging reads exactly the columns of the table's layout (names matched without case; extra
columns ignored; a missing column raises), types each by its rule, packs the numbered roster
columns into arrays, and appends the four delivery tags derived from ``file_name``.  Every raw
row is kept, repeated rows included.  Each table is one ``select``, so Catalyst prunes unread
columns down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rosterflow.functions import casting
from rosterflow.functions.deliveries import delivery_tags_sql
from rosterflow.sources import layouts as L


def check_layout(raw: DataFrame, table: str) -> None:
    """Raise if the raw table lacks a column its layout needs."""
    present = {c.lower() for c in raw.columns}
    missing = [c for c in L.columns_of(table) if c.lower() not in present]
    if missing:
        raise ValueError(f"{table} is missing layout columns: {missing}")


def typed_sql(name: str, rule: str, scale: int = casting.SCORE_SCALE,
              date_form: str = casting.REPORT_DATE_FORM) -> str:
    """SQL expression typing one raw column by its rule."""
    if rule == L.DATE:
        return casting.date_sql(name, date_form)
    if rule == L.SCORE:
        return casting.score_sql(name, scale)
    if rule == L.INT:
        return casting.int_sql(name)
    return f"`{name}`"


def staged_sql(table: str, scale: int = casting.SCORE_SCALE, typed: bool = True,
               date_forms: dict[str, str] | None = None) -> list[str]:
    """Output columns of a staged table in layout order, numbered roster columns as arrays.

    With ``typed=False`` every column stays text (the shape of ingested text files).  ``date_forms`` names the
    form of date columns that differ from the reports' usual one.
    """
    rules = dict(L.LAYOUTS[table])
    arrays = L.ROSTER_ARRAYS if table == L.ROSTER else {}
    first_of = {members[0]: (name, members) for name, members in arrays.items()}
    packed = {m for members in arrays.values() for m in members}

    def one(name: str) -> str:
        form = (date_forms or {}).get(name, casting.REPORT_DATE_FORM)
        return typed_sql(name, rules[name], scale, form) if typed else f"`{name}`"

    out = []
    for name, _ in L.LAYOUTS[table]:
        if name in first_of:
            array_name, members = first_of[name]
            out.append(f"array({', '.join(one(m) for m in members)}) AS {array_name}")
        elif name not in packed:
            out.append(f"{one(name)} AS {name}")
    return out


def stage(raw: DataFrame, table: str, scale: int = casting.SCORE_SCALE,
          date_forms: dict[str, str] | None = None) -> DataFrame:
    """Typed and delivery-tagged rows of one raw report table, in one projection."""
    check_layout(raw, table)
    return raw.selectExpr(*staged_sql(table, scale, date_forms=date_forms), *delivery_tags_sql("file_name"))


def stage_roster(raw: DataFrame, scale: int = casting.SCORE_SCALE,
                 date_forms: dict[str, str] | None = None) -> DataFrame:
    return stage(raw, L.ROSTER, scale, date_forms)


def stage_practice_visits(raw: DataFrame) -> DataFrame:
    return stage(raw, L.PRACTICE_VISITS)


def stage_clinician_visits(raw: DataFrame) -> DataFrame:
    return stage(raw, L.CLINICIAN_VISITS)


def stage_turnover(raw: DataFrame) -> DataFrame:
    return stage(raw, L.TURNOVER)


def stage_voluntary(raw: DataFrame) -> DataFrame:
    return stage(raw, L.VOLUNTARY)


def stage_underserved(raw: DataFrame) -> DataFrame:
    return stage(raw, L.UNDERSERVED)


STAGERS = {
    L.ROSTER: stage_roster,
    L.PRACTICE_VISITS: stage_practice_visits,
    L.CLINICIAN_VISITS: stage_clinician_visits,
    L.TURNOVER: stage_turnover,
    L.VOLUNTARY: stage_voluntary,
    L.UNDERSERVED: stage_underserved,
}


def stage_all(raw_tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: STAGERS[name](df) for name, df in raw_tables.items()}

"""Data-quality checks against brute force over the raw tables read with pandas."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql.types import StringType, StructField, StructType

from rosterflow import jobs
from rosterflow.plans import quality
from rosterflow.sources import layouts as L
from rosterflow.sources.raw import source_scan
from tests.test_plans import plan_text


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def frames(folder):
    return {t: pd.read_parquet(f"{folder}/{t}.parquet") for t in L.TABLE_NAMES}


def key(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def test_duplicate_raw_rows(spark, folder):
    expected = {}
    for t, df in frames(folder).items():
        rows = Counter(tuple(key(v) for v in r) for r in df.itertuples(index=False))
        per_file = defaultdict(int)
        fi = list(df.columns).index("file_name")
        for r, n in rows.items():
            if n > 1:
                per_file[r[fi]] += n - 1
        expected.update({(t, f): n for f, n in per_file.items()})
    got = {(r.table_name, r.file_name): r.duplicate_rows
           for r in jobs.duplicate_raw_rows(spark, folder).collect()}
    assert got == expected


def test_conflicting_file_rows(spark, folder):
    expected = {}
    for t, df in frames(folder).items():
        extra = quality.ENTITY_KEYS.get(t, [])
        distinct = {tuple(key(v) for v in r) for r in df.itertuples(index=False)}
        cols = list(df.columns)
        groups = Counter()
        for r in distinct:
            groups[(r[cols.index("file_name")], r[cols.index("bene_mbi_id")])
                   + tuple(r[cols.index(c)] for c in extra)] += 1
        for g, n in groups.items():
            if n > 1:
                expected[(t, *g, *[None] * (4 - len(g)))] = n
    got = {(r.table_name, r.file_name, r.bene_mbi_id, r.master_id, r.npi_used): r.versions
           for r in jobs.conflicting_file_rows(spark, folder).collect()}
    assert got == expected


def test_whole_rows_are_compared_by_a_digest(spark):
    """Rows that read alike when joined without lengths stay apart, and no wide row is shuffled."""
    # Names made up for the test.
    people = [("A", "1:B", None), ("A", None, "1:B"), ("A", "", "1:B"), ("A", "1:B", None)]
    rows = [dict.fromkeys(L.columns_of(L.TURNOVER)) | dict(zip(("bene_mbi_id", "bene_1st_name", "bene_last_name"), p))
            | {"file_name": "f"} for p in people]
    schema = StructType([StructField(c, StringType()) for c in L.columns_of(L.TURNOVER)])
    raw = {L.TURNOVER: spark.createDataFrame([tuple(r[c] for c in schema.names) for r in rows], schema)}
    conflicts, copies = quality.conflicting_file_rows(raw), quality.duplicate_raw_rows(raw)
    assert [r.versions for r in conflicts.collect()] == [3]
    assert [r.duplicate_rows for r in copies.collect()] == [1]
    for df in (conflicts, copies):
        shuffles = re.findall(r"hashpartitioning\(([^)]*)\)", plan_text(df))
        assert shuffles and not any("bene_last_name" in keys for keys in shuffles)


def _date_ok(text: str) -> bool:
    import datetime as dt
    for pattern, fmt in ((r"[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y"),
                         (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
                         (r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S")):
        if re.fullmatch(pattern, text):
            try:
                dt.datetime.strptime(text, fmt)
                return True
            except ValueError:
                return False
    return False


def test_date_parse_failures(spark, folder):
    expected = Counter()
    for t, df in frames(folder).items():
        if t == L.UNDERSERVED:
            continue
        for c in ("bene_brth_dt", "bene_death_dt"):
            for fn, mbi, v in zip(df.file_name, df.bene_mbi_id, df[c]):
                if key(v) is not None and not _date_ok(v):
                    expected[(t, key(fn), mbi, c, v)] += 1
    got = Counter((r.table_name, r.file_name, r.bene_mbi_id, r.column_name, r.raw_value)
                  for r in jobs.date_parse_failures(spark, folder).collect())
    assert got == expected


def test_identity_drift(spark, folder):
    import datetime as dt
    variants = defaultdict(set)
    for t, df in frames(folder).items():
        if t == L.UNDERSERVED:
            continue
        for r in df.itertuples(index=False):
            first = key(r.bene_1st_name)
            last = key(r.bene_last_name)
            b = key(r.bene_brth_dt)
            birth = None
            if b is not None and _date_ok(b):
                birth = b if "-" in b else dt.datetime.strptime(b, "%m/%d/%Y").strftime("%Y-%m-%d")
                birth = birth[:10]
            variants[r.bene_mbi_id].add((first.strip(" ").lower() if first is not None else None,
                                         last.strip(" ").lower() if last is not None else None,
                                         key(r.bene_sex_cd), birth))
    expected = {k: len(v) for k, v in variants.items() if len(v) > 1}
    got = {r.bene_mbi_id: r.variants for r in jobs.beneficiary_identity_drift(spark, folder).collect()}
    assert got == expected


def test_source_scan_and_mapping(spark, folder, scratch):
    counts = {r.table_name: r.row_count for r in source_scan(spark, folder).collect()}
    assert counts == {t: len(df) for t, df in frames(folder).items()}
    with pytest.raises(Exception):
        source_scan(spark, folder, {L.ROSTER: "no_such_table"}).collect()


def test_raw_schema_check(spark):
    # Made-up layout faults: one missing column, one extra and one in another case.
    cols = [c for c in L.columns_of(L.VOLUNTARY) if c != "va_selection_only"] + ["surplus"]
    cols = [c.upper() if c == "bene_sex_cd" else c for c in cols]
    raw = {t: spark.createDataFrame([], StructType([StructField(c, StringType()) for c in L.columns_of(t)]))
           for t in L.TABLE_NAMES}
    raw[L.VOLUNTARY] = spark.createDataFrame([], StructType([StructField(c, StringType()) for c in cols]))
    got = {r.table_name: r for r in quality.raw_schema_check(spark, raw).collect()}
    assert got[L.VOLUNTARY].missing_columns == ["va_selection_only"]
    assert got[L.VOLUNTARY].extra_columns == ["surplus"]
    assert got[L.ROSTER].expected_columns == 177 and got[L.ROSTER].missing_columns == []


def test_cast_failures_quarantine(spark):
    from tests import golden

    # Made-up bad numeric text in two cells of one roster row.
    rows = golden.scenario_rows()
    bad = dict(rows[L.ROSTER][0])
    bad["hcc_col_3"] = "one"
    bad["esrd_score"] = "1,5"
    rows[L.ROSTER].append(bad)
    raw = golden.frames(spark, rows)
    got = sorted((r.table_name, r.column_name, r.raw_value)
                 for r in quality.cast_failures(raw).collect())
    assert got == [(L.ROSTER, "esrd_score", "1,5"), (L.ROSTER, "hcc_col_3", "one")]
    clean = quality.stage_clean_rows(raw)
    assert clean[L.ROSTER].count() == len(rows[L.ROSTER]) - 1
    with pytest.raises(Exception):
        from rosterflow.operators.staging import stage_roster
        stage_roster(raw[L.ROSTER]).collect()

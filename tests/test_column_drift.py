"""Drift between successive report files equals plain Python over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from rosterflow.plans import quality
from rosterflow.sources.raw import read_report_tables


def plain_drift(rows, columns):
    files = defaultdict(list)
    for r in rows:
        if r.file_name is not None:
            files[r.file_name].append(r)

    def place(name):
        t = name.split(".") + [""] * 7
        early = t[4].startswith("D")
        return ("20" + t[4 if early else 5][1:3], "Y20" + t[4][1:3] if early else t[4], t[5 if early else 6], name)

    order, out = sorted(files, key=place), {}
    for before, name in zip(order, order[1:]):
        for c in columns:
            old, new = (Counter(r[c] for r in files[f]) for f in (before, name))
            n_old, n_new = len(files[before]), len(files[name])
            out[name, c.lower()] = (
                before, new[None] / n_new, old[None] / n_old, len({v for v in new if new[v]} - set(old) - {None}),
                len({v for v in old if old[v]} - set(new) - {None}),
                sum(abs(new[v] / n_new - old[v] / n_old) for v in {*old, *new}) / 2)
    return out


def test_drift_equals_plain_python(spark, data_root):
    raw = read_report_tables(spark, f"{data_root}/sf0.001")
    got = defaultdict(dict)
    for r in quality.delivery_column_drift(raw).collect():
        assert (r.file_name, r.column_name) not in got[r.table_name]
        got[r.table_name][r.file_name, r.column_name] = tuple(r)[2:3] + tuple(r)[4:]
    for table, df in raw.items():
        want = plain_drift(df.collect(), [c for c in df.columns if c not in ("file_name", "directory_name")])
        assert got[table].keys() == want.keys() and want
        for key, (before, *numbers) in want.items():
            assert got[table][key][0] == before
            assert got[table][key][1:] == pytest.approx(numbers, abs=1e-9), key


def test_one_file_has_nothing_to_compare(spark):
    df = spark.createDataFrame([("a", "F.1"), (None, None)], "bene_mbi_id string, file_name string")  # made up
    assert quality.delivery_column_drift({"one": df, "none": df.limit(0)}).count() == 0

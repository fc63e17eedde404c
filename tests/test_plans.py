"""Physical-plan checks: no Python in the hot path, no cartesian products, shuffles as designed."""

from __future__ import annotations

import io
import os
import re
from contextlib import redirect_stdout

import pytest

from rosterflow import jobs
from rosterflow.plans import core


def plan_text(df) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", ["enrollment", "provider_attribution", "assignment_history",
                                  "current_assignment", "enrollment_spans", "duplicate_raw_rows"])
def test_no_python_and_no_cartesian(spark, folder, name):
    text = plan_text(getattr(jobs, name)(spark, folder))
    assert "PythonUDF" not in text and "EvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_roster_shuffled_once_by_beneficiary(spark, folder):
    """Joins and the month ranking reuse one hash partitioning of each input by beneficiary."""
    text = plan_text(core.provider_attribution(core.Staged.read(spark, folder)))
    exchanges = re.findall(r"Exchange (\w+)\(([^)]*)\)", text)
    hashed = [keys for kind, keys in exchanges if kind == "hashpartitioning"]
    by_bene = [k for k in hashed if k.startswith("bene_mbi_id#") and k.count("#") == 1]
    collapse = [k for k in hashed if k.count("#") > 4 and "bene_mbi_id#" in k]
    others = [k for k in hashed if k not in by_bene and k not in collapse]
    # Each of the three inputs: one map-side combined aggregate that collapses exact copies,
    # then one partitioning by beneficiary that every join and the month ranking reuse.
    assert len(by_bene) == 3 and len(collapse) == 3
    # The only other shuffles are the two small aggregates behind the best-priority table.
    assert all(k.startswith("performance_year#") for k in others) and len(others) == 2
    assert "BroadcastExchange" in text


def test_beneficiaries_spread_over_many_partitions(spark, folder):
    """A task's share of the beneficiaries stays small even if the session asks for few shuffle partitions."""
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) < 100
    text = plan_text(core.provider_attribution(core.Staged.read(spark, folder)))
    counts = re.findall(r"hashpartitioning\(bene_mbi_id#\d+, (\d+)\)", text)
    assert counts and all(int(n) > 400 for n in counts)


def test_month_ranking_needs_no_extra_shuffle(spark, folder):
    """History shuffles its inputs (copy counts, then beneficiary); ranked months meet the wide rows where they are."""
    text = plan_text(core.assignment_history(core.Staged.read(spark, folder)))
    hashed = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)
    assert not any(keys.startswith("_roster_fingerprint#") for keys in hashed)
    for keys in hashed:
        single_bene = keys.startswith("bene_mbi_id#") and keys.count("#") == 1
        copy_count = keys.count("#") > 4 and "enroll_month" not in keys
        assert single_bene or copy_count, keys
    assert not any("enroll_month" in k for k in hashed)


@pytest.mark.parametrize("name", ["member_month_keys", "monthly_enrollment_counts", "enrollment_spans",
                                  "rank_month_versions", "practice_panel_months"])
def test_narrow_results_read_few_roster_columns(spark, folder, name):
    """The id, the file name and the twelve flags settle these results."""
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        getattr(jobs, name)(spark, folder).explain("formatted")
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", buffer.getvalue())
    roster = [columns for columns in scans if "enrollflag1" in columns]
    assert roster and all(len(re.split(r",(?![^(]*\))", columns)) <= 14 for columns in roster)
    assert not any("hcc_col" in columns for columns in scans)


@pytest.mark.parametrize("make", [core.enrollment, core.current_assignment])
def test_wide_roster_rows_are_shuffled_once_and_never_ranked(spark, folder, make):
    """Months are ranked without the wide columns, which reach only the chosen ones."""
    text = plan_text(make(core.Staged.read(spark, folder)))
    wide = [line for line in text.splitlines() if "collect_set" in line and "partial" not in line]
    assert len(wide) == 1 and len(re.findall("partial_collect_set", text)) == 1
    assert not any("hcc" in line or "_rows" in line for line in text.splitlines() if re.search(r"\bWindow ", line))


def test_history_ranks_narrow_rows_and_shuffles_wide_ones_once(spark, folder):
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        core.assignment_history(core.Staged.read(spark, folder)).explain("formatted")
    inputs = re.findall(r"\(\d+\) (\w+)[^\n]*\nInput \[\d+\]: \[([^\n]*)\]", buffer.getvalue())
    assert any(kind == "Window" and "enroll_month#" in columns for kind, columns in inputs)
    assert not any(kind == "Window" and "hcc_" in columns for kind, columns in inputs)
    # The aggregate's buffer holds the packed wide columns in its field "first".
    wide = [columns for kind, columns in inputs if kind == "Exchange" and re.search(r"hcc_|\bfirst#", columns)]
    assert len(wide) == 1

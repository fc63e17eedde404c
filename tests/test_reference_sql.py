"""Each job equals its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from rosterflow import jobs
from rosterflow.plans.reference_sql import REFERENCE_SQL
from tests.compare import duckdb_rows, rows_of_spark

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root), folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duckdb_rows(folder, REFERENCE_SQL[name])
    assert df.columns == cols
    actual = rows_of_spark(df)
    assert len(actual) == len(expected)
    assert actual == expected

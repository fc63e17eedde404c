"""Reading the six raw report tables.

Tables are read either from a folder of Parquet files (``<folder>/<name>.parquet``) or, with
no folder, from the session catalog.  A mapping may rename any table; the job then reads the
mapped name but still calls the table by its default name.  A missing table fails the read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.sources.layouts import TABLE_NAMES


def read_table(spark: SparkSession, name: str, folder: str | None = None,
               names: Mapping[str, str] | None = None) -> DataFrame:
    """One raw table by its default name, honouring a name mapping."""
    actual = (names or {}).get(name, name)
    if folder is None:
        return spark.table(actual)
    return spark.read.parquet(f"{folder.rstrip('/')}/{actual}.parquet")


def read_report_tables(spark: SparkSession, folder: str | None = None,
                       names: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """All six raw tables, keyed by default name."""
    unknown = set(names or {}) - set(TABLE_NAMES)
    if unknown:
        raise ValueError(f"unknown report tables in name mapping: {sorted(unknown)}")
    return {t: read_table(spark, t, folder, names) for t in TABLE_NAMES}


def source_scan(spark: SparkSession, folder: str | None = None,
                names: Mapping[str, str] | None = None) -> DataFrame:
    """Row count of each raw table, repeated rows included, under its default name."""
    tables = read_report_tables(spark, folder, names)
    counts = [
        df.groupBy().agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out

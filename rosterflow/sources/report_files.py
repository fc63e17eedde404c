"""Reading report text files: all-text rows bound to columns by each file's header.

Report files are CSV text with a header line.  Every value is read as text (ids keep their
leading zeros; nothing is inferred).  Column order may differ between files, so files are
grouped by their header line and each group is read with that header as its schema; the CSV
reader then checks every file's header against it (``enforceSchema`` off), so a file whose
columns do not match its group fails instead of silently shifting values.  ``file_name`` is
the file's base name and ``directory_name`` its folder relative to the landing root, written
``/a/b/``, or null for the root itself.  A layout column missing from a file fails the read.

Finding the headers reads the first line of each file and no more.  The file list per header is file
metadata, of the same size as the listing Spark keeps on the driver for any file scan.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rosterflow.operators.staging import staged_sql
from rosterflow.sources import layouts as L

# Table number each report layout carries in its file name suffix ``_1-<n>.csv``.
TABLE_NUMBERS = {
    L.ROSTER: 1,
    L.PRACTICE_VISITS: 2,
    L.CLINICIAN_VISITS: 4,
    L.TURNOVER: 5,
    L.VOLUNTARY: 6,
    L.UNDERSERVED: 9,
}

FILE_COLUMNS = {"file_name", "directory_name"}


def _reader(spark: SparkSession, pattern: str):
    return (spark.read.option("recursiveFileLookup", "true")
            .option("pathGlobFilter", pattern))


def _first_line(spark: SparkSession, path: str) -> str:
    jvm = spark._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark._jsc.hadoopConfiguration()).open(file)
    try:
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine() or ""
    finally:
        stream.close()


def headers_by_file(spark: SparkSession, root: str, pattern: str) -> dict[tuple, list[str]]:
    """Files under ``root`` matching ``pattern``, grouped by their header columns."""
    files = _reader(spark, pattern).format("binaryFile").load(root).select("path").collect()
    groups: dict[tuple, list[str]] = defaultdict(list)
    for path in sorted(f.path for f in files):
        header = next(csv.reader([_first_line(spark, path).removeprefix("\ufeff")]), [])
        groups[tuple(c.strip() for c in header)].append(path)
    return groups


def read_report_csv(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Raw text rows of one report layout from the files under ``root``."""
    pattern = f"*_1-{TABLE_NUMBERS[table]}.csv"
    needed = [c for c in L.columns_of(table) if c not in FILE_COLUMNS]
    base = root.rstrip("/")
    parts = []
    for columns, paths in sorted(headers_by_file(spark, root, pattern).items()):
        lowered = {c.lower(): c for c in columns}
        missing = [c for c in needed if c.lower() not in lowered]
        if missing:
            raise ValueError(f"{table} files {paths[:3]} lack columns {missing}")
        schema = StructType([StructField(c, StringType()) for c in columns])
        df = (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
              .option("mode", "FAILFAST").option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False).csv(paths))
        folder = F.regexp_extract(F.url_decode(F.col("_metadata.file_path")),
                                  r"^(.*)/[^/]*$", 1)
        relative = F.regexp_replace(folder, r"^(file:)?/*" + _escape(base.lstrip("/")), "")
        parts.append(df.select(
            *[F.col(lowered[c.lower()]).alias(c) for c in needed],
            F.when(relative != "", F.concat(relative, F.lit("/"))).alias("directory_name"),
            F.url_decode(F.col("_metadata.file_name")).alias("file_name"),
        ))
    if not parts:
        raise ValueError(f"no {table} report files under {root}")
    rows = reduce(DataFrame.unionByName, parts)
    return rows.select(*L.columns_of(table))


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch for ch in text)


def check_file_names(spark: SparkSession, root: str) -> None:
    """Fail if a CSV file under ``root`` belongs to no report table, since it would not be read."""
    known = "|".join(str(n) for n in TABLE_NUMBERS.values())
    paths = _reader(spark, "*.[cC][sS][vV]").format("binaryFile").load(root).select("path")
    unknown = [r.path for r in paths.where(~F.col("path").rlike(rf"_1-({known})\.csv$")).limit(5).collect()]
    if unknown:
        raise ValueError(f"no report table for files {unknown}")


def ingest_report_files(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All six report layouts as raw text tables; fails if a CSV file belongs to none of them."""
    check_file_names(spark, root)
    return {t: read_report_csv(spark, root, t) for t in L.TABLE_NAMES}


def roster_text_rows(raw_roster: DataFrame) -> DataFrame:
    """Roster text rows with the numbered columns packed into arrays, values untyped."""
    return raw_roster.selectExpr(*staged_sql(L.ROSTER, typed=False))

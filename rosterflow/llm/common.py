"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow import session

#: Words are runs of characters other than space and the control characters 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"
WHITE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """The rows computed once and kept in the shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(session.shared_folder(df.sparkSession))
    return df.checkpoint()


def text_bytes(column: str = "text") -> Column:
    """A text column as UTF-8 bytes, null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def unit_hash(*columns: Column | str, seed: Column | int = 0) -> Column:
    """A number from 0 up to 1 that depends only on the columns' values and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def fold(key: str, parts: int) -> Column:
    """The remainder of the checksum of a key's decimal text: a stable split of the rows."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % parts


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, how: str = "left",
                broadcast_rows: int = 100_000, salts: int = 64) -> DataFrame:
    """Join rows with a table that has one row for each value of a non-null key.

    The table is counted first.  Up to ``broadcast_rows`` rows it is broadcast.  Beyond that
    both sides shuffle, with every key dealt over ``salts`` parts so that a frequent value
    does not end up in one task.
    """
    if lookup.count() <= broadcast_rows:
        return rows.join(F.broadcast(lookup), key, how)
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(salts)).cast("int"))
    copies = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.join(copies, [key, "_salt"], how).drop("_salt")

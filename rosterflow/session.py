"""Session settings the jobs rely on, and the shared folder for persisted state.

The jobs key every join and window on the beneficiary id.  Each input is hash-partitioned
once by ``bene_mbi_id``; with ``spark.sql.requireAllClusterKeysForCoPartition`` off, the
joins on (beneficiary, period, year), (beneficiary, year) and the windows on (beneficiary,
month) all reuse that partitioning instead of shuffling again.  Settings are applied when a
job is built because Spark reads them when it plans the action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Plan joins of growing tables as shuffle joins; adaptive execution still switches one to a
    # broadcast when the measured size of its materialized side is under the adaptive limit.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.ansi.enabled": "true",
    # Start from many small shuffle partitions and join them up to this size only, so that a task's sorts and
    # aggregates need no more memory on larger tables.  Shuffled report rows grow much when their months are dated.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "2000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4MB",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_SETTINGS` to the session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for persisted state: the session's ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return folder.rstrip("/")


def kept(df: DataFrame) -> DataFrame:
    """The rows computed once and kept in the shared checkpoint folder, without what led to them."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()

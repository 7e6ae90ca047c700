"""Session-level helpers shared by every job.

Jobs pin the session time zone to UTC because every date in the data model is
a UTC calendar date and every epoch-second conversion assumes it.  Folders
that jobs create for themselves (stream checkpoints, serving tables of a
one-off run) live under the cluster's shared ``spark.checkpoint.dir``; a
machine-local temporary folder would not survive the loss of an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Raises when it is unset: a job must not fall back to a local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that write state")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/nimbus/{job}/{uuid.uuid4().hex}"


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch input over all cores when its scan yields fewer partitions.

    A landed file with one large row group scans as one task; parsing it
    there would leave the other cores idle.  Inputs with more splits than
    cores pass through unchanged, and so do streams.
    """
    if df.isStreaming:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access: leave the plan as it is
        return df
    return df.repartition(cores) if parts < cores else df

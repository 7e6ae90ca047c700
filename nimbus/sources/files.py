"""Writing folders exactly once, without removing anything.

A write keyed by a batch or round id must leave exactly one copy when it is
retried.  ``write_once`` writes each attempt to a folder of its own whose name
starts with an underscore, which readers skip, and renames it to its final
name when it is complete.  A folder with the final name is therefore always
whole, and an attempt that stopped at any point leaves nothing that is read.
This needs a file system that renames folders in one step, as HDFS does.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _file_system(spark: SparkSession, path: str):
    """The path as a Hadoop path, and its file system (any scheme that Spark reads)."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _file_system(spark, path)
    return bool(fs.exists(p))


def write_once(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple = (),
               options: dict | None = None) -> bool:
    """Write ``df`` to ``path`` unless a finished write is already there.

    Returns True when it wrote.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        return False
    parent, name = path.rstrip("/").rsplit("/", 1)
    attempt = f"{parent}/_{name.replace('=', '-')}-{uuid.uuid4().hex}"
    df.write.format(fmt).options(**(options or {})).partitionBy(*partition_by).save(attempt)
    source, fs = _file_system(spark, attempt)
    if not fs.rename(source, _file_system(spark, path)[0]):
        raise OSError(f"could not rename {attempt} to {path}")
    return True

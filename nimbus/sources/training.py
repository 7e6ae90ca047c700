"""The labelled training table: a header CSV (all columns text) or a landed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from nimbus.functions.buckets import FEATURES, LABEL


def read_training_csv(spark: SparkSession, path: str, features=FEATURES,
                      label: str = LABEL) -> DataFrame:
    """Read a comma-separated training file with a header; every column is text.

    No type inference: a column of ``t``/``f`` stays text, and values are kept
    exactly (case, surrounding spaces and line breaks matter to the classifier).
    An empty field is null and quoted empty text is empty text.
    """
    cols = list(features) + [label]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in cols])
    return (spark.read.option("header", "true").option("enforceSchema", "false")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("multiLine", "true").option("escape", '"').option("emptyValue", "")
            .schema(schema).csv(path))

"""Topics: the observations and forecasts feeds, on Kafka or as files.

A topic record has ``topic, partition, offset, key, value, timestamp``.  On
Kafka the source provides these columns itself; a folder of Parquet files of
the same shape stands in for a topic where no broker is available, and is
also how landed feeds are archived.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.sources.files import write_once
from nimbus.sources.tables import PROVIDER_FORECAST_DDL, TOPIC_RECORD_DDL

KAFKA = "kafka"


@dataclass(frozen=True)
class Topic:
    """Where a feed lives: ``format`` is ``kafka`` or a file format such as ``parquet``.

    For Kafka, ``options`` carry ``kafka.bootstrap.servers``, security
    settings and ``subscribe`` (reading) or ``topic`` (writing); secrets come
    from the caller, never from this package.  For files, ``path`` is the
    topic folder.
    """

    format: str = "parquet"
    path: str | None = None
    options: dict = field(default_factory=dict)
    name: str = "observations"


def read_topic_stream(spark: SparkSession, topic: Topic, max_per_trigger: int | None = None,
                      starting: str = "latest") -> DataFrame:
    """A topic as a streaming DataFrame of topic records.

    Kafka starts from ``starting`` offsets on the first run only (later runs
    resume from the checkpoint) and tolerates offsets lost to retention.
    ``max_per_trigger`` caps offsets (Kafka) or files (file topics) per
    micro-batch for back-pressure.
    """
    if topic.format == KAFKA:
        r = (spark.readStream.format(KAFKA).option("startingOffsets", starting)
             .option("failOnDataLoss", "false").options(**topic.options))
        if max_per_trigger:
            r = r.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return r.load().select("topic", "partition", "offset", "key", "value", "timestamp")
    r = (spark.readStream.schema(TOPIC_RECORD_DDL).format(topic.format)
         .option("recursiveFileLookup", "true").options(**topic.options))
    if max_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_per_trigger))
    return r.load(topic.path)


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """A topic read once, as a batch DataFrame."""
    if topic.format == KAFKA:
        return (spark.read.format(KAFKA).option("startingOffsets", "earliest")
                .option("failOnDataLoss", "false").options(**topic.options).load())
    return (spark.read.format(topic.format).option("recursiveFileLookup", "true")
            .options(**topic.options).load(topic.path))


def read_forecast_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed provider forecast responses as a stream of new files."""
    r = (spark.readStream.schema(PROVIDER_FORECAST_DDL).format(fmt)
         .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.load(path)


def file_record_ids(batch_id: int) -> list[Column]:
    """``partition`` and ``offset`` a file topic assigns to the records of one write.

    The partition is the writing task's partition; the offset packs the batch
    id, the task partition and the row's position, so ids are unique per
    record without any coordination between tasks.
    """
    mid = F.monotonically_increasing_id()
    local = mid.bitwiseAND(F.lit((1 << 33) - 1))
    part = F.spark_partition_id()
    return [part.alias("partition"),
            (F.lit(batch_id).cast("bigint") * F.lit(1 << 42)
             + part.cast("bigint") * F.lit(1 << 32) + local).alias("offset")]


def as_topic_records(messages: DataFrame, topic_name: str, batch_id: int = 0) -> DataFrame:
    """Unkeyed messages (a ``value`` column of bytes) as file-topic records."""
    return messages.select(F.lit(topic_name).alias("topic"), *file_record_ids(batch_id),
                           F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary"),
                           F.current_timestamp().alias("timestamp"))


def write_topic(messages: DataFrame, topic: Topic, batch_id: int = 0) -> None:
    """Write unkeyed messages (``value``, optional ``headers``) to a topic in one batch.

    File topics get one folder per write, named by ``batch_id``; a retry of
    a write that already committed is skipped, so it never adds a copy.
    """
    if topic.format == KAFKA:
        cols = [F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary")]
        if "headers" in messages.columns:
            cols.append(F.col("headers"))
        messages.select(*cols).write.format(KAFKA).options(**topic.options).save()
        return
    write_once(as_topic_records(messages, topic.name, batch_id), f"{topic.path}/batch={batch_id}",
               topic.format)

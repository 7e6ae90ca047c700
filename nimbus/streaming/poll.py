"""Polling the weather service for every place and publishing the responses.

A poll round fetches the current conditions of every place (spread over the
executors) and writes each successful response, unchanged, to the
observations topic as an unkeyed record.  ``weather_poll_stream`` repeats
rounds on a processing-time trigger, using Spark's ``rate`` source as the
clock; each round's folders are named by the stream's run and its batch id, so
a retried round adds nothing and a new checkpoint skips nothing.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nimbus.sources.files import write_once
from nimbus.sources.service import WeatherService, fetch_current
from nimbus.sources.topics import Topic, write_topic
from nimbus.streaming.jobs import run_id

POLL_INTERVAL = "300 seconds"


def poll_round(places: DataFrame, service: WeatherService, topic: Topic, round_id: int,
               landing: str, units: str = "metric", tasks: int | None = None,
               failures: Topic | None = None) -> DataFrame:
    """Fetch every place once, land the responses, then publish them.

    The raw responses are written to ``landing/round=<id>`` before anything
    reads them: a live service cannot be replayed, so a lost executor must
    not cause a second, different fetch of what was already published.
    Successful responses go to ``topic`` unchanged; failures (with the error)
    to ``failures`` when given.  Returns the landed responses.
    """
    spark = places.sparkSession
    req = places.select(F.lit(None).cast("string").alias("q"), "lat", "lon",
                        F.lit(units).alias("units"))
    path = f"{landing}/round={round_id}"
    write_once(fetch_current(req, service, tasks), path)
    got = spark.read.parquet(path)
    write_topic(got.filter(F.col("value").isNotNull()).select("value"), topic, round_id)
    if failures is not None:
        bad = got.filter(F.col("value").isNull()).select(
            F.encode(F.to_json(F.struct("lat", "lon", "units", "url", "error")), "UTF-8")
            .alias("value"))
        write_topic(bad, failures, round_id)
    return got


def weather_poll_stream(spark: SparkSession, load_places, service: WeatherService, topic: Topic,
                        checkpoint: str, landing: str, interval: str = POLL_INTERVAL,
                        units: str = "metric", failures: Topic | None = None) -> StreamingQuery:
    """Run a poll round every ``interval`` until stopped; ``load_places()`` is re-read each round.

    File topics get a folder for each run, and offsets start again with a new
    checkpoint.
    """
    clock = spark.readStream.format("rate").option("rowsPerSecond", "1").load()

    def one_round(_: DataFrame, batch_id: int) -> None:
        run = f"run={run_id(spark, checkpoint)}"
        to, failed = (t and replace(t, path=t.path and f"{t.path}/{run}") for t in (topic, failures))
        poll_round(load_places(), service, to, batch_id, f"{landing}/{run}", units, failures=failed)

    return (clock.writeStream.foreachBatch(one_round).option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval).queryName("weather_poll").start())

"""Streaming jobs: the drained result equals the batch job, also across a restart."""

import json

import pytest
from pyspark.sql import functions as F
from nimbus.plans import batch
from nimbus.sources.topics import Topic, read_topic_stream
from tests import compare


def land(df, dest, clock="timestamp"):
    """Yield after landing each of two legs of ``df`` (earlier arrivals first) in ``dest``."""
    c = F.col(clock).cast("double")
    mid = df.select(((F.min(c) + F.max(c)) / 2).alias("m")).first()[0]
    for leg, part in enumerate((df.filter(c < mid), df.filter(~(c < mid) | c.isNull()))):
        part.repartition(3).write.parquet(f"{dest}/leg={leg}")
        yield leg


def drain(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        assert q.exception() is None


@pytest.fixture(scope="module")
def feed(spark, tiny):
    return spark.read.parquet(f"{tiny}/observation_feed.parquet")


def run_feed_job(spark, feed, tmp, start):
    landing = f"{tmp}/landing"
    for _ in land(feed, landing):
        drain(start(read_topic_stream(spark, Topic(path=landing), max_per_trigger=2)))


def rows(df, cols=None):
    return compare.spark_rows(df, cols)


def test_training_csv_keeps_text(spark, tmp_path):
    from nimbus.sources.training import read_training_csv
    path = tmp_path / "train.csv"
    path.write_text("Outlook,Temp,Humidity,Windy,Play\r\nSunny,Hot,High,f,no\r\n"
                    "Rainy ,Mild,Normal,t,yes\r\n")
    got = [tuple(r) for r in read_training_csv(spark, str(path)).collect()]
    assert got == [("Sunny", "Hot", "High", "f", "no"), ("Rainy ", "Mild", "Normal", "t", "yes")]


def test_batch_keyed_writes_never_duplicate(spark, tmp_path):
    from nimbus.sources.files import write_once
    path = f"{tmp_path}/t/batch=7"
    spark.range(3).write.parquet(f"{tmp_path}/t/_batch-7-stopped")  # an attempt that never finished
    assert write_once(spark.range(5), path)
    assert not write_once(spark.range(100), path)
    assert spark.read.parquet(path).count() == 5
    assert spark.read.parquet(f"{tmp_path}/t").count() == 5


def test_land_refuses_an_existing_path(spark, tmp_path):
    from nimbus.plans.batch import land
    land(spark.range(3), f"{tmp_path}/t")
    with pytest.raises(Exception):
        land(spark.range(3), f"{tmp_path}/t")
    assert spark.read.parquet(f"{tmp_path}/t").count() == 3


def topic_rows(spark, dest, leg, records):
    """Land made-up records: (broker second, payload text or null)."""
    (spark.createDataFrame([(i, float(t), v) for i, (t, v) in enumerate(records)], "i bigint, t double, v string")
     .select(F.lit("observations").alias("topic"), F.lit(leg).alias("partition"), F.col("i").alias("offset"),
             F.lit(None).cast("binary").alias("key"), F.col("v").cast("binary").alias("value"),
             F.col("t").cast("timestamp").alias("timestamp"))
     .write.parquet(f"{dest}/leg={leg}"))


def reading(place, dt=0, temp=1.0, main="Rain"):
    return json.dumps({"coord": {"lat": place, "lon": 0}, "weather": [{"main": main}], "main": {"temp": temp, "humidity": 1},
                       "wind": {"speed": 1}, "dt": dt})

"""Buckets, units, display text and local times."""

import pytest
from pyspark.sql import functions as F

from nimbus.functions import buckets, timefmt, units


def one(spark, col, ddl, rows):
    return [r[0] for r in spark.createDataFrame(rows, ddl).select(col).collect()]


def test_bucket_boundaries(spark):
    df = spark.createDataFrame([(15.0, 70, 8.0), (25.0, 69, 7.99), (14.99, None, None)],
                               "t double, h bigint, w double")
    got = df.select(buckets.temp_bucket(F.col("t")), buckets.humidity_bucket(F.col("h")),
                    buckets.windy_bucket(F.col("w"))).collect()
    assert [tuple(r) for r in got] == [("Mild", "High", "t"), ("Hot", "Normal", "f"),
                                       ("Cool", None, None)]


def test_outlook_bucket(spark):
    got = one(spark, buckets.outlook_bucket(F.col("c")), "c string",
              [("Clear",), ("Snow",), ("Thunderstorm",), ("Mist",), ("rain",), (None,)])
    assert got == ["Sunny", "Rainy", "Rainy", "Overcast", "Overcast", None]


def test_band(spark):
    rows = [(20.0, "metric"), (20.01, "metric"), (60.0, "imperial"), (60.01, "imperial"),
            (None, "metric")]
    got = one(spark, units.band(F.col("t"), F.col("u")), "t double, u string", rows)
    assert got == ["cool", "warm", "cool", "warm", "cool"]


def test_whole_text(spark):
    got = one(spark, units.whole_text(F.col("x")), "x double",
              [(2.5,), (-2.5,), (-0.4,), (None,), (21.49,)])
    assert got == ["3", "-3", "-0", None, "21"]


def test_conversions(spark):
    r = spark.createDataFrame([(100.0, 0.44704)], "c double, s double").select(
        units.to_fahrenheit(F.col("c")), units.to_mph(F.col("s"))).collect()[0]
    assert r[0] == pytest.approx(212.0) and r[1] == pytest.approx(1.0)


LOCAL = [
    (1657000000, "Europe/Rome", "Tuesday, 05 Jul 2022 | Local time: 07:46 AM"),
    (1657000000, "Asia/Kathmandu", "Tuesday, 05 Jul 2022 | Local time: 11:31 AM"),
    (1648342799, "Europe/Berlin", "Sunday, 27 Mar 2022 | Local time: 01:59 AM"),
    (1648342800, "Europe/Berlin", "Sunday, 27 Mar 2022 | Local time: 03:00 AM"),
    (1647135000, "Europe/Berlin", "Sunday, 13 Mar 2022 | Local time: 02:30 AM"),
    (1704067200, "America/New_York", "Sunday, 31 Dec 2023 | Local time: 07:00 PM"),
    (1704067200, "Mars/Olympus_Mons", None),
    (1704067200, None, None),
    (None, "Europe/Rome", None),
]


def test_local_times(spark):
    col = timefmt.local_text(F.col("s"), F.col("z"), timefmt.LOCAL_TIME_PATTERN)
    got = one(spark, col, "s bigint, z string", [(s, z) for s, z, _ in LOCAL])
    assert got == [w for _, _, w in LOCAL]


def test_weekday_and_clock(spark):
    df = spark.createDataFrame([(1657000000, "Europe/Rome")], "s bigint, z string")
    r = df.select(timefmt.local_text(F.col("s"), F.col("z"), timefmt.WEEKDAY_PATTERN),
                  timefmt.local_text(F.col("s"), F.col("z"), timefmt.CLOCK_PATTERN)).collect()[0]
    assert tuple(r) == ("Tue", "07:46 AM")


def test_icon_url(spark):
    got = one(spark, units.icon_url("https://x/img/wn/", F.col("i")), "i string",
              [("10d",), (None,)])
    assert got == ["https://x/img/wn/10d@2x.png", None]

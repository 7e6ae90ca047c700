"""Analytics over the observation history.

All of these read the feed once and aggregate with partial (map-side)
aggregation, so a hot location costs one partial row per task.  Jobs that
need row order within a location use the skew-safe previous-row lookup of
:mod:`nimbus.operators.sequences`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions.buckets import is_wet
from nimbus.operators.observations import (checked, first_arrivals, flatten_current,
                                           located_current)
from nimbus.operators.sequences import with_previous

LATE_SECONDS = 3600
POLL_SECONDS = 300


def utc_date(epoch_seconds: Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / 86400).cast("int"))


def busiest_locations(feed: DataFrame, top: int = 10) -> DataFrame:
    """Top locations by valid records (repeats included), with their current name.

    Counting and the newest-name pick share one aggregation; the ranking is a
    top-k (per-partition heaps, merged), never a global sort.
    """
    cur = located_current(feed)
    per = cur.groupBy("lat", "lon").agg(
        F.count(F.lit(1)).alias("records"),
        F.max_by("name", F.struct("dt", "timestamp", "partition", "offset")).alias("name"))
    ranked = per.orderBy(F.col("records").desc(), F.col("lat").asc(), F.col("lon").asc()).limit(top)
    w = Window.orderBy(F.col("records").desc(), F.col("lat").asc(), F.col("lon").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "lat", "lon",
                         "records", "name")


def approx_distinct_locations_daily(feed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per UTC date, an HLL sketch estimate of the distinct exact (lat, lon) pairs.

    The sketch keeps exact coupons for small counts and about 1% relative
    error for large ones; sketches merge across tasks, so no location list
    is ever shuffled.
    """
    cur = located_current(feed)
    key = F.xxhash64("lat", "lon")
    return (cur.groupBy(utc_date(F.col("dt")).alias("date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_config_k)).alias("locations")))


def temperature_quantiles_by_country(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median / 90th percentile of temp per country."""
    cur = flatten_current(feed).filter(F.col("temp").isNotNull())
    q = F.percentile_approx("temp", [0.5, 0.9], accuracy)
    return (cur.groupBy("country").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("country", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def arrival_lag_stats(feed: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per (lat, lon): records, mean and max lag (broker time minus dt), late count."""
    cur = located_current(feed)
    lag = F.unix_micros("timestamp") / 1e6 - F.col("dt")
    return (cur.select("lat", "lon", lag.alias("lag"))
            .groupBy("lat", "lon")
            .agg(F.count(F.lit(1)).alias("records"), F.avg("lag").alias("mean_lag"),
                 F.max("lag").alias("max_lag"),
                 F.count(F.when(F.col("lag") > late_seconds, 1)).alias("late")))


def reject_report(feed: DataFrame) -> DataFrame:
    """Per UTC date of arrival: records, rejected records and their share."""
    c = checked(feed)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    return (c.groupBy(day.alias("date"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.col("reject_reason")).alias("rejected"))
            .select("date", "records", "rejected",
                    (F.col("rejected") / F.col("records")).alias("rejected_share")))


def feed_gaps(feed: DataFrame, max_gap_seconds: int = 2 * POLL_SECONDS) -> DataFrame:
    """Neighbouring distinct reading times of a place more than ``max_gap_seconds`` apart."""
    times = located_current(feed).select("lat", "lon", "dt").distinct()
    linked = with_previous(times, ["lat", "lon"], "dt")
    gap = F.col("dt") - F.col("prev_dt")
    return (linked.filter(gap > max_gap_seconds)
            .select("lat", "lon", F.col("prev_dt").alias("gap_start"),
                    F.col("dt").alias("gap_end"), gap.alias("gap_seconds")))


def condition_share(feed: DataFrame) -> DataFrame:
    """How often each condition occurs at each location (de-duplicated readings)."""
    per = first_arrivals(feed).groupBy("lat", "lon", "details").agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("lat", "lon")
    return per.select("lat", "lon", "details", "n",
                      (F.col("n") / F.sum("n").over(w)).alias("share"))


def daily_location_summary(feed: DataFrame) -> DataFrame:
    """Per location and UTC date: temperature range and mean, humidity, wind, wet share."""
    rows = first_arrivals(feed)
    return (rows.groupBy("lat", "lon", utc_date(F.col("dt")).alias("date"))
            .agg(F.count(F.lit(1)).alias("observations"), F.min("temp").alias("min_temp"),
                 F.max("temp").alias("max_temp"), F.avg("temp").alias("mean_temp"),
                 F.avg("humidity").alias("mean_humidity"), F.max("speed").alias("max_speed"),
                 F.avg(is_wet(F.col("details")).cast("double")).alias("wet_share")))


def rain_onset_events(feed: DataFrame) -> DataFrame:
    """Readings that are wet while the location's previous reading was not."""
    rows = first_arrivals(feed).select("lat", "lon", "dt", "details")
    linked = with_previous(rows, ["lat", "lon"], "dt", carry=("details",))
    onset = (is_wet(F.col("details")) & F.col("prev_dt").isNotNull()
             & ~is_wet(F.col("prev_details")))
    return linked.filter(onset).select("lat", "lon", "dt", "details", "prev_dt", "prev_details")


def country_conditions(latest: DataFrame) -> DataFrame:
    """Per country (null is its own group) over current conditions."""
    return latest.groupBy("country").agg(
        F.count(F.lit(1)).alias("locations"), F.avg("temp").alias("mean_temp"),
        F.max("speed").alias("max_speed"),
        F.count(F.when(is_wet(F.col("details")), 1)).alias("wet"))

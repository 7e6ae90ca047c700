"""Observation feed: validation, parsing, projections and per-location picks.

The feed is a topic of raw current-weather payloads (``topic, partition,
offset, key, value, timestamp``).  Everything here is a projection of one
``from_json`` call, so it runs in a single pass over the feed, batch or
stream, with no shuffle except where a per-location pick needs one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.functions.buckets import DEFAULT_BUCKETS, BucketSpec, bucket_columns
from nimbus.functions.payload import (PAYLOAD_FIELDS, parse_payload, payload_struct,
                                      payload_text, reject_reason, strip_whitespace)

RECORD_KEY = ["topic", "partition", "offset"]

CURRENT_FIELDS = ["lat", "lon", "temp", "feels_like", "temp_min", "temp_max", "humidity",
                  "name", "dt", "country", "sunrise", "sunset", "details", "icon", "speed"]


def checked(feed: DataFrame) -> DataFrame:
    """Add ``_payload`` (parsed struct) and ``reject_reason`` to every feed record.

    The parse (and the whitespace-trimmed text the framing check reads) is
    wrapped in ``inline(array(...))`` so Catalyst materialises it once per
    row instead of re-evaluating it in each consumer.  A feed that already has
    both columns is returned as it is.
    """
    if "_payload" in feed.columns:
        return feed
    text = payload_text(F.col("value"))
    with_parse = feed.select("*", F.inline(F.array(F.struct(
        parse_payload(text).alias("_parsed"), strip_whitespace(text).alias("_trimmed")))))
    reason = reject_reason(F.col("value"), text, F.col("_parsed"), F.col("_trimmed"))
    return with_parse.withColumns({"reject_reason": reason, "_payload": payload_struct(F.col("_parsed"))}
                                  ).drop("_trimmed", "_parsed")


def validate_payloads(feed: DataFrame) -> DataFrame:
    """One row per feed record: ``valid`` and a ``reject_reason`` (null when valid)."""
    return checked(feed).select(
        *RECORD_KEY, F.col("reject_reason").isNull().alias("valid"), "reject_reason")


def rejected_records(feed: DataFrame) -> DataFrame:
    """Quarantine: rejected records with their raw bytes and the reason."""
    return (checked(feed).filter(F.col("reject_reason").isNotNull())
            .select(*RECORD_KEY, "key", "value", "timestamp", "reject_reason"))


def is_parsed(df: DataFrame) -> bool:
    """True for a table of already parsed valid observations (see :func:`parsed_table`)."""
    return "value" not in df.columns and all(f in df.columns for f in PAYLOAD_FIELDS)


def valid_parsed(feed: DataFrame, keep: tuple = ("timestamp",)) -> DataFrame:
    """Valid records only, with the parsed payload fields as top-level columns.

    ``feed`` is either the raw topic (parsed here) or a landed table of parsed
    valid observations, which is used as it is: no JSON is parsed again, and
    the Parquet scan reads only the nested fields a job uses.
    """
    if is_parsed(feed):
        return feed.select(*RECORD_KEY, *keep, *PAYLOAD_FIELDS)
    c = checked(feed).filter(F.col("reject_reason").isNull())
    return c.select(*RECORD_KEY, *keep, *[F.col("_payload")[f].alias(f) for f in PAYLOAD_FIELDS])


def parsed_table(feed: DataFrame) -> DataFrame:
    """Valid observations, parsed once, with broker time and the UTC date of the reading.

    Land this (partitioned by ``date``) and point the history and report
    jobs at it instead of the raw topic.
    """
    p = valid_parsed(feed, keep=("timestamp",))
    day = F.date_from_unix_date(F.floor(F.col("dt") / 86400).cast("int"))
    return p.withColumn("date", day)


def parse_observations(feed: DataFrame) -> DataFrame:
    """Typed nested observation records of the valid payloads."""
    return valid_parsed(feed, keep=())


def _first_condition(weather: Column) -> Column:
    return F.get(weather, 0)


def extract_features(feed: DataFrame) -> DataFrame:
    """The four raw classifier readings and the reading time as text."""
    p = valid_parsed(feed, keep=())
    return p.select(*RECORD_KEY, *feature_readings(p))


def feature_readings(p: DataFrame) -> list[Column]:
    """outlook, temp, humidity, windy (a speed) and date (dt as decimal text)."""
    return [
        _first_condition(p["weather"])["main"].alias("outlook"),
        p["main"]["temp"].alias("temp"),
        p["main"]["humidity"].alias("humidity"),
        p["wind"]["speed"].alias("windy"),
        p["dt"].cast("string").alias("date"),
    ]


def current_columns(p: DataFrame) -> list[Column]:
    """The fifteen-field current-conditions record of a parsed observation."""
    first = _first_condition(p["weather"])
    return [
        p["coord"]["lat"].alias("lat"), p["coord"]["lon"].alias("lon"),
        p["main"]["temp"].alias("temp"), p["main"]["feels_like"].alias("feels_like"),
        p["main"]["temp_min"].alias("temp_min"), p["main"]["temp_max"].alias("temp_max"),
        p["main"]["humidity"].alias("humidity"), p["name"].alias("name"), p["dt"].alias("dt"),
        p["sys"]["country"].alias("country"), p["sys"]["sunrise"].alias("sunrise"),
        p["sys"]["sunset"].alias("sunset"), first["main"].alias("details"),
        first["icon"].alias("icon"), p["wind"]["speed"].alias("speed"),
    ]


def flatten_current(feed: DataFrame, keep: tuple = ()) -> DataFrame:
    """Every valid record flattened to the dashboard's current-conditions fields."""
    p = valid_parsed(feed, keep=keep)
    return p.select(*RECORD_KEY, *keep, *current_columns(p))


def located_current(feed: DataFrame) -> DataFrame:
    """Valid records that carry a coordinate, flattened, with the broker timestamp."""
    p = valid_parsed(feed, keep=("timestamp",)).filter(F.col("coord").isNotNull())
    return p.select(*RECORD_KEY, "timestamp", *current_columns(p))


def discretize_features(feed: DataFrame, spec: BucketSpec = DEFAULT_BUCKETS) -> DataFrame:
    """Each valid record's readings mapped onto the training vocabulary."""
    r = extract_features(feed)
    return r.select(*RECORD_KEY, *bucket_columns(r["outlook"], r["temp"], r["humidity"],
                                                 r["windy"], spec))


def latest_conditions(feed: DataFrame) -> DataFrame:
    """One row per exact (lat, lon): the valid record with the greatest dt.

    Ties go to the greatest broker timestamp, then partition, then offset.
    ``max_by`` is a declarative aggregate, so each task keeps only its own best
    record per location before the shuffle: a location holding a third of the
    feed costs one row per task, not a third of the data in one task.
    """
    return latest_of(located_current(feed))


def latest_of(current: DataFrame) -> DataFrame:
    """Newest record per (lat, lon) of flattened current rows with record keys."""
    cols = [*RECORD_KEY, *CURRENT_FIELDS]
    order = F.struct("dt", "timestamp", "partition", "offset")
    best = current.groupBy("lat", "lon").agg(
        F.max_by(F.struct(*cols), order).alias("r"))
    return best.select(*[F.col("r")[c].alias(c) for c in cols])


DEDUP_FIELDS = ["lat", "lon", "dt", "name", "temp", "feels_like", "temp_min", "temp_max",
                "humidity", "details", "icon", "speed"]


def first_arrivals(feed: DataFrame) -> DataFrame:
    """One row per exact (lat, lon, dt): the record that reached the topic first.

    First means least broker timestamp, then partition, then offset.  The
    grouping key includes the reading time, so even the busiest place spreads
    over many groups.
    """
    return first_of(located_current(feed))


def first_of(current: DataFrame) -> DataFrame:
    """First arrival per (lat, lon, dt) of flattened current rows with record keys."""
    cols = [*RECORD_KEY, *DEDUP_FIELDS]
    order = F.struct("timestamp", "partition", "offset")
    best = current.groupBy("lat", "lon", "dt").agg(F.min_by(F.struct(*cols), order).alias("r"))
    return best.select(*[F.col("r")[c].alias(c) for c in cols])

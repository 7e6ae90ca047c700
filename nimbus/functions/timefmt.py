"""Epoch seconds rendered as local text in a row's own IANA time zone.

Spark raises on an unknown zone name, even inside ``try_*`` functions, so
zone names are checked against the zones the JVM knows first and unknown
ones become null (null text, row kept).  Patterns render in English.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Dashboard formats: "Tuesday, 05 Jul 2022 | Local time: 07:46 AM", "07:46 AM", "Tue".
LOCAL_TIME_PATTERN = "EEEE, dd MMM yyyy' | Local time: 'hh:mm a"
CLOCK_PATTERN = "hh:mm a"
WEEKDAY_PATTERN = "EEE"


@functools.lru_cache(maxsize=1)
def _jvm_zone_ids() -> frozenset:
    spark = SparkSession.getActiveSession()
    try:
        ids = spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds()
        return frozenset(str(z) for z in ids)
    except Exception:
        import zoneinfo
        return frozenset(zoneinfo.available_timezones())


def known_zones() -> list:
    """Region-based zone ids that both the JVM and the tz database define."""
    return sorted(_jvm_zone_ids())


def safe_zone(zone: Column) -> Column:
    """The zone name when it is a known region id, else null."""
    return F.when(zone.isin(*known_zones()), zone)


def local_timestamp(epoch_seconds: Column, zone: Column) -> Column:
    """Wall-clock time of an instant in ``zone`` (null for an unknown zone).

    Requires a UTC session time zone (see :func:`nimbus.config.use_utc`).
    """
    return F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds), safe_zone(zone))


def local_text(epoch_seconds: Column, zone: Column, pattern: str) -> Column:
    return F.date_format(local_timestamp(epoch_seconds, zone), pattern)


def local_date(epoch_seconds: Column, zone: Column) -> Column:
    return F.to_date(local_timestamp(epoch_seconds, zone))

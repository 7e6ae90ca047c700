"""Landed tables of the weather data model.

Each table is one Parquet dataset named ``<name>.parquet`` inside a tables
folder; the folder is always a caller's argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OBSERVATION_FEED = "observation_feed"
PLACES = "places"
PROVIDER_FORECASTS = "provider_forecasts"
TRAINING_ROWS = "training_rows"
LOCATION_REQUESTS = "location_requests"
WATCHLIST = "watchlist"
RAIN_HISTORY = "rain_history"

# Topic record as landed: one row per message on the observations topic.
TOPIC_RECORD_DDL = (
    "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, "
    "timestamp TIMESTAMP")

HOURLY_ENTRY_DDL = (
    "dt BIGINT, temp DOUBLE, humidity BIGINT, wind_speed DOUBLE, "
    "weather ARRAY<STRUCT<main: STRING, icon: STRING>>")
DAILY_ENTRY_DDL = (
    "dt BIGINT, temp STRUCT<day: DOUBLE>, weather ARRAY<STRUCT<icon: STRING>>")
PROVIDER_FORECAST_DDL = (
    "fetch_id BIGINT, lat DOUBLE, lon DOUBLE, timezone STRING, fetched_at TIMESTAMP, "
    f"hourly ARRAY<STRUCT<{HOURLY_ENTRY_DDL}>>, daily ARRAY<STRUCT<{DAILY_ENTRY_DDL}>>")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table of the tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))

"""Joins of tables that grow with time must not broadcast them, however small they look."""

import datetime

from nimbus.operators import forecasts as fc
from nimbus.operators.rain import extended_history
from nimbus.sources.tables import PROVIDER_FORECAST_DDL

READINGS = "lat double, lon double, dt long, temp double, details string"


def broadcasts(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin")


def test_forecasts_and_readings_meet_without_a_broadcast(spark):
    entries = spark.createDataFrame([(1.0, 2.0, 3600)], "lat double, lon double, dt long")
    observed = spark.createDataFrame([(1.0, 2.0, 3601, 10.0, "Rain")], READINGS)
    pairs = fc.observed_entries(entries, observed)
    assert broadcasts(pairs) == 0
    assert pairs.count() == 1


def test_history_is_extended_without_broadcasting_it(spark):
    history = spark.createDataFrame([], "location_id long, date date, Outlook string, Temp string, Humidity string, Windy string, Rain string")
    places = spark.createDataFrame([(1, 1.0, 2.0)], "location_id long, lat double, lon double")
    days = extended_history(history, places, spark.createDataFrame([], PROVIDER_FORECAST_DDL), spark.createDataFrame([], READINGS))
    # Only the places, which don't grow with time, may be broadcast.
    assert broadcasts(days) <= 1

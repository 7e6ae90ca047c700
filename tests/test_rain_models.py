"""Rain models per place, worked out by hand on a few days made up for the tests."""

import datetime

import pytest

from nimbus.operators import rain

DAYS = "location_id bigint, date date, Outlook string, Temp string, Humidity string, Windy string, Rain string"


def day(place, month, outlook, fell):
    return place, datetime.date(2025, month, 1), outlook, None, None, None, fell


def test_outlook_uses_the_own_model_or_that_of_all_places(spark, tmp_path):
    # Place 1: rainy skies bring rain. Place 2: they do not. Place 3 has no labelled day.
    history = spark.createDataFrame([
        day(1, 3, "Rainy", "yes"), day(1, 3, "Rainy", "yes"), day(1, 3, "Sunny", "no"),
        day(2, 3, "Rainy", "no"), day(3, 3, "Rainy", None)], DAYS)
    models = rain.fit_rain_models(history, f"{tmp_path}/models")
    places = spark.createDataFrame([(1, 1.0, 1.0), (2, 2.0, 2.0), (3, 3.0, 3.0), (4, 9.0, 9.0)],
                                   "location_id bigint, lat double, lon double")
    march = 1772600000  # an hour in March 2026
    hour = "named_struct('dt', {}, 'temp', 1D, 'humidity', 1L, 'wind_speed', 1D, 'weather', array(named_struct('main', {})))"
    hourly = f"array({hour.format(f'{march}L', repr('Snow'))}, {hour.format(f'{march + 3600}L', repr('Rain'))})"
    latest = places.filter("location_id < 4").selectExpr("lat", "lon", f"{hourly} AS hourly")
    got = {r["location_id"]: r for r in rain.place_rain_outlook(places, latest, models).collect()}
    assert sorted(got) == [1, 2, 3] and all(r["slot"] == 1 and r["dt"] == march + 3600 for r in got.values())
    # Place 1, label yes (2 of 3 days): Rainy (2+1)/(2+2), March (2+1)/(2+1); no: (0+1)/(1+2), (1+1)/(1+1).
    yes, no = 2 / 3 * 3 / 4 * 1, 1 / 3 * 1 / 3 * 1
    assert got[1]["p_rain"] == pytest.approx(yes / (yes + no)) and got[1]["rain"] and got[1]["own_history"]
    assert got[2]["p_rain"] == 0 and not got[2]["rain"] and got[2]["own_history"]
    # All places, yes (2 of 4): 3/4 and 1; no: (1+1)/(2+2) and 1.
    assert got[3]["p_rain"] == pytest.approx(0.6) and got[3]["rain"] and not got[3]["own_history"]


def test_backtest(spark, tmp_path):
    train = spark.createDataFrame([day(1, 3, "Rainy", "yes"), day(1, 3, "Rainy", "yes"), day(2, 3, "Rainy", "no")], DAYS)
    test = spark.createDataFrame([day(1, 3, "Rainy", "yes"), day(2, 3, "Rainy", "no"), day(2, 3, "Rainy", "yes"),
                                  day(3, 3, "Rainy", "no")], DAYS)
    got = rain.backtest(train, test, rain.fit_rain_models(train, f"{tmp_path}/models")).orderBy("location_id").collect()
    assert [tuple(r) for r in got] == [(1, 2, 1, 1, 1), (2, 1, 2, 1, 1), (3, 0, 1, 0, 0)]
    nothing = train.limit(0)
    got = rain.backtest(nothing, test, rain.fit_rain_models(nothing, f"{tmp_path}/none")).orderBy("location_id").collect()
    assert [tuple(r) for r in got] == [(1, 0, 1, None, None), (2, 0, 2, None, None), (3, 0, 1, None, None)]

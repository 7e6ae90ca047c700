"""Reports and the classifier's tables on a few made-up rows, with results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from nimbus.operators import bayes as nb
from nimbus.operators import locations as loc
from nimbus.operators import reports as rep

CURRENT = ("lat double, lon double, temp double, feels_like double, temp_min double, temp_max double, humidity bigint, name string, "
           "dt bigint, country string, sunrise bigint, sunset bigint, details string, icon string, speed double")
# Thursday 2026-03-05, 12:00 UTC.
NOON = 1772712000


def conditions(spark, *places):
    return spark.createDataFrame([(lat, 10.0, 20.0, 19.0, 15.0, 25.0, 50, name, NOON, "IT", NOON - 6 * 3600, NOON + 6 * 3600,
                                   "Clear", "01d", 3.0) for lat, name in places], CURRENT)


def test_weather_report_joins_the_next_entries_in_local_time(spark):
    hourly = [(NOON + 3600 * i, float(i)) for i in range(8)]
    daily = [(NOON + 86400 * i, 10.0 + i) for i in range(3)]
    latest = (spark.createDataFrame([(1.0, 10.0, "Europe/Rome", hourly, daily), (3.0, 10.0, "UTC", hourly, daily)],
                                    "lat double, lon double, timezone string, h array<struct<dt: bigint, temp: double>>, d array<struct<dt: bigint, temp: double>>")
              .selectExpr("lat", "lon", "timezone", "transform(h, x -> named_struct('dt', x.dt, 'temp', x.temp, 'weather', array(named_struct('icon', '02d')))) AS hourly",
                          "transform(d, x -> named_struct('dt', x.dt, 'temp', named_struct('day', x.temp), 'weather', array(named_struct('icon', '03d')))) AS daily"))
    rows = rep.weather_report(conditions(spark, (1.0, "Rome"), (2.0, "Nowhere")), latest).collect()
    assert [(r["name"], r["timezone"], r["temp"]) for r in rows] == [("Rome", "Europe/Rome", 20.0)]
    # Rome is an hour ahead; entry 0 is the current hour and day.
    assert [tuple(h) for h in rows[0]["hourly"]] == [(f"{h:02d}:00 PM", float(h - 1), "02d") for h in range(2, 7)]
    assert [tuple(d) for d in rows[0]["daily"]] == [("Fri", 11.0, "03d"), ("Sat", 12.0, "03d")]


def test_watchlist_weather_ignores_case_and_lists_each_place_once(spark):
    watch = spark.createDataFrame([(1, " ROME"), (2, "rome"), (3, "Atlantis"), (4, None)], "watch_id bigint, title string")
    got = loc.watchlist_weather(conditions(spark, (1.0, "Rome"), (2.0, "Rome"), (3.0, "Romeo")), watch)
    assert sorted((r["lat"], r["name"]) for r in got.collect()) == [(1.0, "Rome"), (2.0, "Rome")]


@pytest.fixture(scope="module")
def training(spark):
    rows = [("Sunny", "Hot", "yes"), ("Sunny", None, "yes"), ("Rainy", "Hot", "no"), ("Sunny", "Cool", "no"), ("Rainy", "Cool", None)]
    return spark.createDataFrame(rows, "Outlook string, Temp string, Play string")


def test_likelihoods_of_each_value(training):
    got = {(r["feature"], r["value"], r["label"]): (r["n"], r["likelihood_laplace"], r["likelihood_add_one"])
           for r in nb.likelihood_table(nb.fit(training, ("Outlook", "Temp"))).collect()}
    # (n + 1) / (rows of the label with a value + distinct values), and without the distinct values.
    want = {("Outlook", "Sunny", "yes"): (2, 3 / 4, 3 / 2), ("Outlook", "Rainy", "yes"): (0, 1 / 4, 1 / 2),
            ("Outlook", "Sunny", "no"): (1, 2 / 4, 2 / 2), ("Outlook", "Rainy", "no"): (1, 2 / 4, 2 / 2),
            ("Temp", "Hot", "yes"): (1, 2 / 3, 2 / 1), ("Temp", "Cool", "yes"): (0, 1 / 3, 1 / 1),
            ("Temp", "Hot", "no"): (1, 2 / 4, 2 / 2), ("Temp", "Cool", "no"): (1, 2 / 4, 2 / 2)}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values)


def test_likelihoods_of_the_evidence(spark, training):
    records = spark.createDataFrame([(1, "Sunny", "Mild"), (2, None, "Hot")], "id int, a string, b string")
    model = nb.fit_model(training, ("Outlook", "Temp"))
    got = {(r["id"], r["label"], r["feature"], r["value"], r["n"]): r["likelihood"]
           for r in nb.evidence_likelihoods(records, {"Outlook": F.col("a"), "Temp": F.col("b")}, model, ["id"]).collect()}
    assert got == pytest.approx({
        (1, "yes", "Outlook", "Sunny", 2): 3 / 4, (1, "no", "Outlook", "Sunny", 1): 2 / 4,
        (1, "yes", "Temp", "Mild", 0): 1 / 3, (1, "no", "Temp", "Mild", 0): 1 / 4,
        (2, "yes", "Temp", "Hot", 1): 2 / 3, (2, "no", "Temp", "Hot", 1): 2 / 4})

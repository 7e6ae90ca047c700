"""Forecast slices, reports, request resolution and the weather service fetch."""

import datetime as dt
import json
import os
import urllib.parse
import urllib.request

import pytest
from pyspark.sql import functions as F

from nimbus.operators import forecasts as fc
from nimbus.operators import locations as loc
from nimbus.operators import reports as rep
from nimbus.plans import batch
from nimbus.sources import service as svc
from nimbus.sources.tables import PROVIDER_FORECAST_DDL


def response(fetch_id, n_hourly, n_daily, zone="Europe/Rome", lat=1.0, lon=2.0, fetched=0):
    hourly = [(1657000000 + 3600 * i, float(i), 50, 2.0, [("Rain", "10d")]) for i in range(n_hourly)]
    daily = [(1657000000 + 86400 * i, (float(i),), [("01d",)]) for i in range(n_daily)]
    return (fetch_id, lat, lon, zone,
            dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=fetched),
            hourly, daily)


@pytest.mark.parametrize("n,expected", [(0, 0), (1, 0), (3, 2), (8, 5)])
def test_slices(spark, n, expected):
    df = spark.createDataFrame([response(1, n, n)], PROVIDER_FORECAST_DDL)
    assert fc.daily_forecast(df).count() == expected
    assert fc.hourly_forecast(df).count() == expected
    e = df.select(fc.daily_entries(F.col("daily"), F.col("timezone")).alias("d")).first()["d"]
    assert len(e) == expected


def test_null_arrays_give_empty_lists(spark):
    row = (1, 1.0, 2.0, "Europe/Rome", dt.datetime(2026, 3, 1), None, None)
    df = spark.createDataFrame([row], PROVIDER_FORECAST_DDL)
    r = df.select(fc.daily_entries(F.col("daily"), F.col("timezone")).alias("d"),
                  fc.hourly_entries(F.col("hourly"), F.col("timezone")).alias("h")).first()
    assert r["d"] == [] and r["h"] == []


def test_titles_in_local_time(spark):
    df = spark.createDataFrame([response(1, 3, 3)], PROVIDER_FORECAST_DDL)
    d = fc.daily_forecast(df).orderBy("position").first()
    h = fc.hourly_forecast(df).orderBy("position").first()
    assert d["title"] == "Wed" and d["temp"] == 1.0 and d["icon"] == "01d"
    assert h["title"] == "08:46 AM"


def test_latest_forecast_pick_and_duplicates(spark):
    rows = [response(1, 3, 3, fetched=1), response(2, 3, 3, fetched=2), response(2, 3, 3, fetched=2),
            response(3, 3, 3, fetched=2)]
    got = fc.latest_forecasts(spark.createDataFrame(rows, PROVIDER_FORECAST_DDL)).collect()
    assert len(got) == 1 and got[0]["fetch_id"] == 3


def test_payload_check(spark):
    rows = [response(1, 8, 8), response(2, 8, 8, zone="Nowhere/Land"), response(3, 5, 8),
            response(4, 1, 0)]
    got = {r["fetch_id"]: r for r in fc.forecast_payload_check(
        spark.createDataFrame(rows, PROVIDER_FORECAST_DDL)).collect()}
    assert got[1]["usable"] and not got[2]["usable"] and not got[3]["usable"]
    assert got[4]["hourly_spaced"] and got[4]["daily_count"] == 0


def test_report_and_display(spark, tiny):
    report = batch.weather_report(spark, tiny)
    disp = rep.display_report(report, "https://icons")
    assert disp.count() == 2 * report.count()
    r = disp.filter("units = 'imperial'").first()
    assert r["wind_text"].endswith(" mph") and r["temp_text"].endswith("°")
    assert r["icon_url"].startswith("https://icons/")


def test_requests_resolve_by_name_before_point(spark):
    places = spark.createDataFrame([(1, "Berlin", 52.52, 13.405), (2, "Berlin ", 10.0, 10.0),
                                    (3, "Potsdam", 52.39, 13.06)],
                                   "location_id bigint, name string, lat double, lon double")
    reqs = spark.createDataFrame([
        (1, " berlin ", 0.0, 0.0, None), (2, None, 52.40, 13.07, "imperial"),
        (3, "", None, None, None), (4, "Atlantis", None, None, None),
        (5, None, -40.0, -40.0, None)],
        "request_id bigint, q string, lat double, lon double, units string")
    res = loc.resolve_requests(reqs, places).collect()
    by = {}
    for r in res:
        by.setdefault(r["request_id"], set()).add(r["location_id"])
    assert by == {1: {1, 2}, 2: {3}, 3: {None}, 4: {None}, 5: {None}}


def test_unresolved_reasons(spark, sf001):
    got = {r["reason"] for r in batch.unresolved_requests(spark, sf001).collect()}
    assert got <= {"no_input", "unknown_name", "no_place_nearby", "no_report"}
    answered = batch.weather_report_batch(spark, sf001).select("request_id").distinct().count()
    unresolved = batch.unresolved_requests(spark, sf001).count()
    total = spark.read.parquet(f"{sf001}/location_requests.parquet").count()
    assert answered + unresolved == total


def test_city_search_edge_cases(spark, sf001):
    cur = batch.latest_conditions(spark, sf001)
    assert loc.city_search(cur, "").count() == 0
    assert loc.city_search(cur, None).count() == 0
    assert loc.city_search(cur, "  østerlund ").count() == loc.city_search(cur, "Østerlund").count() > 0


def test_fetch_with_saved_responses_and_failures(spark, tmp_path):
    service = svc.WeatherService(base=f"file://{tmp_path}/svc",
                                 current_template="{base}/weather/{params}.json")
    reqs = spark.createDataFrame([(1, "Port d'Avelle", None, None, None),
                                  (2, "Port d'Avelle", None, None, None),
                                  (3, None, 45.5, 9.2, "imperial"), (4, "Nowhere", None, None, None)],
                                 "request_id bigint, q string, lat double, lon double, units string")
    urls = svc.fetch_current(reqs.drop("request_id"), svc.WeatherService(
        base="file:///unused", current_template="{base}/weather/{params}.json"))
    for r in urls.select("q", "url").collect():
        if r["q"] == "Nowhere":
            continue
        path = urllib.request.url2pathname(urllib.parse.urlparse(
            r["url"].replace("file:///unused", f"file://{tmp_path}/svc")).path)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            json.dump({"name": r["q"]}, fh)
    got = svc.fetch_current(reqs.drop("request_id"), service, tasks=2).collect()
    assert len(got) == 3
    ok = [r for r in got if r["error"] is None]
    assert len(ok) == 2 and all(r["value"] for r in ok)
    assert [r for r in got if r["q"] == "Nowhere"][0]["error"]
    assert "units=metric" in [r for r in got if r["q"] == "Port d'Avelle"][0]["url"]


def test_poll_round_lands_then_publishes(spark, tmp_path):
    from nimbus.sources.topics import Topic, read_topic
    from nimbus.streaming.poll import poll_round
    service = svc.WeatherService(base=f"file://{tmp_path}/svc",
                                 current_template="{base}/weather/{params}.json")
    places = spark.createDataFrame([(1, "A", 10.5, 20.25), (2, "B", -3.0, 4.0)],
                                   "location_id bigint, name string, lat double, lon double")
    # A made-up saved response for the first place only; the second call fails.
    body = json.dumps({"coord": {"lat": 10.5, "lon": 20.25}, "name": "A"})
    folder = tmp_path / "svc" / "weather"
    folder.mkdir(parents=True)
    (folder / "lat=10.5&lon=20.25&units=metric.json").write_text(body)
    topic = Topic(path=f"{tmp_path}/topic")
    bad = Topic(path=f"{tmp_path}/failures", name="failures")
    landed = poll_round(places, service, topic, 0, f"{tmp_path}/landing", failures=bad)
    assert landed.count() == 2
    got = read_topic(spark, topic).collect()
    assert [r["value"].decode() for r in got] == [body]
    assert read_topic(spark, bad).count() == 1


def test_command_line_lists_and_runs_jobs(spark, tiny, tmp_path, capsys):
    from nimbus.__main__ import jobs, main
    assert {"feed_gaps", "weather_report_batch", "observation_posterior"} <= set(jobs())
    assert main(["--list"]) == 0
    assert "feed_gaps" in capsys.readouterr().out
    assert main(["class_priors", tiny, "--out", str(tmp_path / "priors")]) == 0
    assert spark.read.parquet(str(tmp_path / "priors")).count() == 2


def test_answer_requests_equals_the_separate_jobs(spark, sf001, tmp_path):
    from tests import compare
    answered, unresolved = batch.answer_requests(spark, sf001, str(tmp_path / "run"))
    assert compare.same(compare.spark_rows(answered),
                        compare.spark_rows(batch.weather_report_batch(spark, sf001)))
    assert compare.same(compare.spark_rows(unresolved),
                        compare.spark_rows(batch.unresolved_requests(spark, sf001)))


def test_dashboard_page_settings_and_missing_values(spark):
    res = spark.createDataFrame([(1, "imperial", 7, 1.0, 2.0), (2, None, 7, 1.0, 2.0), (3, None, 8, 3.0, 4.0),
                                 (4, None, None, None, None)],
                                "request_id bigint, units string, location_id bigint, plat double, plon double")
    entries = "array(named_struct('title', 'Mon', 'temp', 2.5D, 'icon', '01d'))"
    full = spark.sql(f"""SELECT 1D lat, 2D lon, 20.5D temp, 20D feels_like, -0.4D temp_min, 21D temp_max, 55L humidity,
        'Sant''Élia' name, 0L dt, 'IT' country, 3600L sunrise, 43200L sunset, 'Clear' details, '01d' icon, 4.4704D speed,
        'UTC' timezone, {entries} daily, {entries} hourly""")
    bare = full.withColumns({"lat": F.lit(3.0), "lon": F.lit(4.0), "temp": F.lit(None).cast("double"),
                             "speed": F.lit(None).cast("double"), "country": F.lit(None).cast("string")})
    got = {r["request_id"]: r for r in rep.dashboard_pages(
        res, full.unionByName(bare), {"metric": "m/s", "imperial": "mph"}, {"metric": 21, "imperial": 60}).collect()}
    assert sorted(got) == [1, 2, 3]
    assert (got[1]["background"], got[1]["temp_text"], got[1]["wind_text"]) == ("warm", "69°", "10 mph")
    assert (got[2]["background"], got[2]["low_text"], got[2]["wind_text"]) == ("cool", "-0°", "4 m/s")
    assert got[2]["place"] == "Sant'Élia, IT" and got[2]["sunrise_local"] == "01:00 AM"
    assert [tuple(e) for e in got[2]["daily"]] == [("Mon", "3°", "01d")]
    assert got[3]["background"] == "cool" and got[3]["temp_text"] is None and got[3]["wind_text"] is None

"""The service client without a network: replies are made up for the tests."""

import io
import time
import urllib.error
import urllib.request

import pandas as pd
import pytest

from nimbus.sources import service
from nimbus.sources.topics import Topic, read_topic
from nimbus.streaming.poll import weather_poll_stream


@pytest.mark.parametrize("codes, value, error, calls", [
    ([429, 503], b"ok", None, 3), ([503, 503, 503], None, "http 503", 3), ([404], None, "http 404", 1)])
def test_busy_services_are_asked_again(monkeypatch, codes, value, error, calls):
    left, asked = list(codes), []

    def reply(url, timeout):
        asked.append(url)
        if left:
            raise urllib.error.HTTPError(url, left.pop(0), "made up", {}, None)
        return io.BytesIO(b"ok")

    monkeypatch.setattr(urllib.request, "urlopen", reply)
    fetch = service._fetcher(service.WeatherService("http://weather.test", pause_seconds=0))
    row = next(fetch([pd.DataFrame({"url": ["http://weather.test/a"]})])).iloc[0]
    assert (row["value"], row["error"], len(asked)) == (value, error, calls)


def test_a_reply_that_is_no_forecast_is_an_error(spark, tmp_path):
    (tmp_path / "a.json").write_text("<html>made up</html>")
    client = service.WeatherService(f"file://{tmp_path}", forecast_template="{base}/a.json?{params}")
    row = service.fetch_forecasts(spark.createDataFrame([(1.0, 2.0)], "lat double, lon double"), client).first()
    assert row["hourly"] is None and row["error"]


def test_a_report_asks_for_the_forecast_of_the_place_that_was_found(spark, tmp_path):
    replies = tmp_path / "replies"
    replies.mkdir()
    (replies / "q=Rome&units=imperial").write_text('{"coord": {"lat": 41.9, "lon": 12.5}}')
    (replies / "q=Nowhere&units=metric").write_text('{"message": "made up"}')
    (replies / f"lat=41.9&lon=12.5&units=imperial&exclude={service.FORECAST_EXCLUDE}").write_text(
        '{"timezone": "Europe/Rome", "hourly": [{"dt": 1, "temp": 60.5}], "daily": []}')
    client = service.WeatherService(f"file://{replies}", current_template="{base}/{params}", forecast_template="{base}/{params}", retries=0)
    asked = spark.createDataFrame([("Rome", "imperial"), (" Rome", "imperial"), ("Nowhere", None), ("Lost", None)], "q string, units string")
    rows = service.fetch_reports(asked.selectExpr("q", "0D AS lat", "0D AS lon", "units"), client, f"{tmp_path}/out").collect()
    got = {r["q"]: r for r in rows}
    assert len(rows) == 3 and got["Rome"]["timezone"] == "Europe/Rome" and got["Rome"]["hourly"][0]["temp"] == 60.5
    assert got["Nowhere"]["hourly"] is None and got["Nowhere"]["error"] is None and got["Lost"]["error"]


def test_polling_goes_on_until_stopped_and_after_a_new_start(spark, tmp_path):
    (tmp_path / "lat=1.0&lon=2.0&units=metric").write_text("made up")
    client = service.WeatherService(f"file://{tmp_path}", current_template="{base}/{params}", retries=0)
    places = spark.createDataFrame([(1.0, 2.0), (3.0, 4.0)], "lat double, lon double")
    topic, failures = Topic(path=f"{tmp_path}/topic"), Topic(path=f"{tmp_path}/failures", name="failures")
    asked = []

    def load_places():
        asked.append(1)
        return places

    for run in (1, 2):  # the second run has a new checkpoint over the same topic
        stream = weather_poll_stream(spark, load_places, client, topic, f"{tmp_path}/checkpoint-{run}",
                                     f"{tmp_path}/landing", "1 second", failures=failures)
        end = time.time() + 60
        while len(asked) < 3 * run and stream.isActive and time.time() < end:
            time.sleep(0.2)
        stream.stop()
        assert stream.exception() is None
        # A round counts when the next one has begun.
        assert read_topic(spark, topic).count() >= 2 * run
    assert {bytes(r["value"]) for r in read_topic(spark, topic).collect()} == {b"made up"}
    assert all(b'"lat":3.0' in r["value"] for r in read_topic(spark, failures).collect())


def test_replies_are_handed_on_in_small_parts(monkeypatch):
    monkeypatch.setattr(urllib.request, "urlopen", lambda url, timeout: io.BytesIO(url.encode()))
    urls = [f"http://weather.test/{i}" for i in range(2 * service.REPLIES_AT_ONCE + 1)]
    parts = list(service._fetcher(service.WeatherService("http://weather.test"))([pd.DataFrame({"url": urls})]))
    assert [len(p) for p in parts] == [service.REPLIES_AT_ONCE, service.REPLIES_AT_ONCE, 1]
    assert [v.decode() for p in parts for v in p["value"]] == urls

"""Payload validation and parsing, on crafted records and against a plain-Python check."""

import json

import pytest
from pyspark.sql import functions as F

from nimbus.functions.payload import strip_whitespace
from nimbus.operators import observations as obs
from nimbus.sources.tables import TOPIC_RECORD_DDL

GOOD = {"coord": {"lon": 13.3989, "lat": 42.3498}, "weather": [{"id": 500, "main": "Rain",
        "icon": "10d"}], "main": {"temp": 21.5, "feels_like": 21.9, "temp_min": 19, "temp_max":
        24.5, "humidity": 83}, "wind": {"speed": 3}, "clouds": {"all": 75}, "dt": 1657000000,
        "sys": {"country": "IT", "sunrise": 1656992460, "sunset": 1657048440}, "name": "L'Aquila"}


def payload(**changes):
    d = json.loads(json.dumps(GOOD))
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d).encode()


CASES = [
    ("double quotes with an apostrophe in the name", payload(), True),
    ("single quotes", payload(name="Aquila").decode().replace('"', "'").encode(), True),
    ("single quotes around an apostrophe", payload().decode().replace('"', "'").encode(), False),
    ("fractional humidity", payload(main={**GOOD["main"], "humidity": 83.5}), False),
    ("empty weather", payload(weather=[]), False),
    ("two conditions", payload(weather=GOOD["weather"] + [{"main": "Mist", "icon": "50d"}]), True),
    ("no main", payload(main=...), False),
    ("no wind", payload(wind=...), False),
    ("null temp", payload(main={**GOOD["main"], "temp": None}), False),
    ("missing coord, name and sys", payload(coord=..., name=..., sys=...), True),
    ("unknown field", payload(extra={"x": "y" * 5000}), True),
    ("truncated", payload()[:120], False),
    ("not utf-8", payload()[:60] + b"\xff\xfe" + payload()[60:], False),
    ("empty bytes", b"", False),
    ("null value", None, False),
    ("a json array", b"[1, 2]", False),
    ("missing dt", payload(dt=...), False),
    ("accented name", payload(name="Østerlund Ñeto"), True),
    ("two objects", payload() + b" " + payload(), False),
    ("two objects with a comma", payload() + b"," + payload(), False),
    ("junk after the object", payload() + b" junk }", False),
    ("a brace too many", payload() + b"}", False),
    ("text that closes the list and opens another", payload() + b'],"x":[{}', False),
    ("text that repeats the list", payload() + b'],"payloads":[' + payload(), False),
    ("text that brings its own marks", b'{"_mark":"1"},' + payload() + b',{"_mark":"1"}]} {}', False),
    ("white space around", b" \n" + payload() + b"\t\n", True),
    ("condition is a number", payload(weather=[{"main": 5, "icon": "10d"}]), False),
    ("condition is an object", payload(weather=[{"main": {"a": 1}, "icon": "10d"}]), False),
    ("condition is null", payload(weather=[{"main": None, "icon": "10d"}]), False),
    ("name is a number", payload(name=7), False),
    ("name is null", payload(name=None), True),
    ("temp is not a number", payload(main={**GOOD["main"], "temp": "NaN"}), False),
    ("temp is a bare NaN", payload(main={**GOOD["main"], "temp": float("nan")}), False),
]


@pytest.fixture(scope="module")
def crafted(spark):
    rows = [("observations", 0, i, None, v, None) for i, (_, v, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, TOPIC_RECORD_DDL)


def test_crafted_validity(crafted):
    got = {r["offset"]: (r["valid"], r["reject_reason"])
           for r in obs.validate_payloads(crafted).collect()}
    for i, (label, _, valid) in enumerate(CASES):
        assert got[i][0] is valid, label
        assert (got[i][1] is None) is valid, label
        if not valid:
            assert got[i][1].strip(), label


def test_text_is_kept_exactly(crafted):
    rows = {r["offset"]: r for r in obs.flatten_current(crafted).collect()}
    assert rows[0]["name"] == "L'Aquila"
    assert rows[17]["name"] == "Østerlund Ñeto"
    assert rows[5]["details"] == "Rain" and rows[5]["icon"] == "10d"
    assert rows[9]["lat"] is None and rows[9]["country"] is None


def test_extract_features_date_text(crafted):
    r = {x["offset"]: x for x in obs.extract_features(crafted).collect()}[0]
    assert (r["outlook"], r["temp"], r["humidity"], r["windy"], r["date"]) == (
        "Rain", 21.5, 83, 3.0, "1657000000")


def _python_valid(value: bytes | None) -> bool:
    if value is None:
        return False
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return False
    s = text.strip()
    if s.startswith("{'"):
        s = s.replace("'", '"')
    try:
        d = json.loads(s)
    except ValueError:
        return False
    if not isinstance(d, dict):
        return False
    w, m, wind = d.get("weather"), d.get("main"), d.get("wind")
    if not isinstance(w, list) or not w or not isinstance(w[0], dict):
        return False
    if not isinstance(w[0].get("main"), str):
        return False
    if not isinstance(m, dict) or not isinstance(wind, dict):
        return False

    def num(x):
        return isinstance(x, (int, float)) and not isinstance(x, bool)

    def whole(x):
        return isinstance(x, int) and not isinstance(x, bool)
    return (num(m.get("temp")) and num(wind.get("speed")) and whole(m.get("humidity"))
            and whole(d.get("dt")))


def test_whole_feed_matches_plain_python(spark, odd):
    feed = spark.read.parquet(f"{odd}/observation_feed.parquet")
    got = {(r["partition"], r["offset"]): r["valid"]
           for r in obs.validate_payloads(feed).collect()}
    want = {(r["partition"], r["offset"]): _python_valid(r["value"])
            for r in feed.select("partition", "offset", "value").collect()}
    assert got == want


def test_parse_runs_once_per_row(spark, tiny):
    feed = spark.read.parquet(f"{tiny}/observation_feed.parquet")
    plan = obs.latest_conditions(feed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1


def test_scan_reads_only_needed_columns(spark, tiny):
    feed = spark.read.parquet(f"{tiny}/observation_feed.parquet")
    plan = obs.latest_conditions(feed)._jdf.queryExecution().executedPlan().toString()
    assert "key:binary" not in plan


def test_latest_prefers_newer_reading_then_later_arrival(spark):
    def rec(offset, dt, ts, temp):
        body = payload(dt=dt, main={**GOOD["main"], "temp": temp})
        return ("observations", 0, offset, None, body, ts)
    import datetime as d
    t0 = d.datetime(2026, 3, 1, tzinfo=d.timezone.utc)
    rows = [rec(1, 100, t0 + d.timedelta(hours=5), 1.0),   # late arrival, newest reading
            rec(2, 90, t0 + d.timedelta(hours=1), 2.0),
            rec(3, 100, t0 + d.timedelta(hours=2), 3.0)]   # same dt, earlier arrival
    feed = spark.createDataFrame(rows, TOPIC_RECORD_DDL)
    r = obs.latest_conditions(feed).collect()
    assert len(r) == 1 and r[0]["temp"] == 1.0
    first = obs.first_arrivals(feed).collect()
    assert {x["dt"]: x["temp"] for x in first} == {100: 3.0, 90: 2.0}


def test_record_key_columns(spark, crafted):
    assert obs.validate_payloads(crafted).columns == [
        "topic", "partition", "offset", "valid", "reject_reason"]
    assert F is not None


def test_surrounding_whitespace_and_trailing_text(spark):
    rows = [("observations", 0, 0, None, b"\n  " + payload() + b"\r\n", None),
            ("observations", 0, 1, None, payload() + b" trailing", None)]
    got = {r["offset"]: r["valid"] for r in obs.validate_payloads(
        spark.createDataFrame(rows, TOPIC_RECORD_DDL)).collect()}
    assert got == {0: True, 1: False}


def _python_parse(value: bytes):
    s = value.decode("utf-8").strip()
    if s.startswith("{'"):
        s = s.replace("'", '"')
    return json.loads(s)


def test_parse_observations_matches_plain_python(spark, odd):
    feed = spark.read.parquet(f"{odd}/observation_feed.parquet")
    raw = {(r["partition"], r["offset"]): r["value"]
           for r in feed.select("partition", "offset", "value").collect()}
    parsed = obs.parse_observations(feed).collect()
    assert len(parsed) == sum(1 for v in raw.values() if _python_valid(v))
    for r in parsed:
        d = _python_parse(raw[(r["partition"], r["offset"])])

        def sub(obj, *names):
            return None if obj is None else {n: obj.get(n) for n in names}
        coord = d.get("coord")
        assert (None if r["coord"] is None else r["coord"].asDict()) == sub(coord, "lat", "lon")
        assert [w.asDict() for w in r["weather"]] == [
            {"main": w.get("main"), "icon": w.get("icon")} for w in d["weather"]]
        assert r["main"].asDict() == sub(d["main"], "temp", "feels_like", "temp_min", "temp_max",
                                         "humidity")
        assert r["wind"].asDict() == sub(d["wind"], "speed")
        assert (None if r["sys"] is None else r["sys"].asDict()) == sub(
            d.get("sys"), "country", "sunrise", "sunset")
        assert (r["dt"], r["name"]) == (d["dt"], d.get("name"))
        clouds = d.get("clouds")
        assert (json.loads(r["clouds"]) if r["clouds"] is not None else None) == clouds


def test_history_jobs_run_on_the_parsed_table(spark, sf001, tmp_path):
    from nimbus.operators import history as hist
    from nimbus.plans import batch
    from tests import compare
    feed = spark.read.parquet(f"{sf001}/observation_feed.parquet")
    batch.land_parsed_observations(spark, sf001, str(tmp_path / "parsed"))
    parsed = spark.read.parquet(str(tmp_path / "parsed"))
    for job in (hist.feed_gaps, hist.rain_onset_events, hist.busiest_locations,
                hist.daily_location_summary, hist.arrival_lag_stats):
        a, b = job(feed), job(parsed)
        assert compare.same(compare.spark_rows(a), compare.spark_rows(b)), job.__name__
        plan = b._jdf.queryExecution().executedPlan().toString()
        assert "from_json" not in plan
    assert compare.same(compare.spark_rows(obs.latest_conditions(feed)),
                        compare.spark_rows(obs.latest_conditions(parsed)))
    gaps = hist.feed_gaps(parsed)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<coord:struct<lat:double,lon:double>,dt:bigint" in gaps


def test_whitespace_is_stripped_only_around_the_text(spark):
    texts = ['{"a": 1}', ' \t{"a": 1}\r\n', '{"a": 1}\n', '\n{"a": 1}', " a } ", "", " \n", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(strip_whitespace(F.col("t"))).collect()]
    assert got == [t if t is None else t.strip(" \t\r\n") for t in texts]

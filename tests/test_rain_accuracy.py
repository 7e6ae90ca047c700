"""Predicted against observed rain, with values worked out by hand."""

import pytest

from nimbus.operators import forecasts as fc


def test_rain_accuracy_by_lead_time(spark):
    predicted = spark.createDataFrame([
        (1.0, 2.0, 1, 3600, "yes", 0.8), (1.0, 2.0, 2, 7200, "no", 0.4), (1.0, 2.0, 1, 5400, "yes", 0.6),
        (1.0, 9.0, 1, 3600, "yes", 0.8), (1.0, 2.0, 3, None, "yes", 0.8)],
        "lat double, lon double, lead_hours int, dt long, prediction string, p_yes double")
    observed = spark.createDataFrame([
        (1.0, 2.0, 3600, 10.0, "Rain"), (1.0, 2.0, 7199, 10.0, "Clear"), (1.0, 2.0, 7200, 10.0, "Drizzle")],
        "lat double, lon double, dt long, temp double, details string")
    got = {r["lead_hours"]: tuple(r)[1:] for r in fc.rain_accuracy(predicted, observed).collect()}
    # Lead 1: the first entry meets Rain and Clear, the one at half past meets Clear and Drizzle.
    assert got[1] == (4, 2, 0, 2, 0.5, pytest.approx((0.04 + 0.64 + 0.36 + 0.16) / 4))
    assert got[2] == (1, 0, 1, 0, 0.0, pytest.approx(0.36))
    assert set(got) == {1, 2}


def test_every_request_is_answered_or_has_a_reason(spark, tiny):
    from nimbus.plans import batch
    requests = {r[0] for r in spark.read.parquet(f"{tiny}/location_requests.parquet").select("request_id").collect()}
    rows = batch.request_answers(spark, tiny).select("request_id", "location_id", "reason").collect()
    answered = {r["request_id"] for r in rows if r["reason"] is None}
    refused = [r["request_id"] for r in rows if r["reason"] is not None]
    assert answered | set(refused) == requests and not answered & set(refused)
    assert len(refused) == len(set(refused))


def test_a_forecast_hour_with_many_readings_stays_one_row(spark):
    entries = spark.createDataFrame([(1.0, 2.0, 3600), (1.0, 2.0, 9000)], "lat double, lon double, dt long")
    observed = spark.createDataFrame([(1.0, 2.0, 3600 + i, 10.0, "Rain" if i < 3 else "Clear") for i in range(10)],
                                     "lat double, lon double, dt long, temp double, details string")
    assert [tuple(r) for r in fc.with_observed_rain(entries, observed).collect()] == [(1.0, 2.0, 3600, 3, 7)]

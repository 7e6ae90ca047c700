"""Approximate aggregates stay within their stated error."""

from nimbus.operators import history as hist
from nimbus.operators import observations as obs


def test_quantiles_rank_within_one_percent(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/observation_feed.parquet")
    got = {r["country"]: r for r in hist.temperature_quantiles_by_country(feed).collect()}
    temps: dict = {}
    for r in obs.flatten_current(feed).select("country", "temp").collect():
        if r["temp"] is not None:
            temps.setdefault(r["country"], []).append(r["temp"])
    assert set(got) == set(temps)
    for country, values in temps.items():
        values.sort()
        n = len(values)
        row = got[country]
        assert row["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = row[col]
            assert v in values
            lo = values.index(v)                      # first rank holding v
            hi = n - 1 - values[::-1].index(v)        # last rank holding v
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (country, col)


def test_distinct_locations_within_five_percent(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/observation_feed.parquet")
    got = {r["date"]: r["locations"] for r in hist.approx_distinct_locations_daily(feed).collect()}
    exact: dict = {}
    for r in obs.located_current(feed).select("dt", "lat", "lon").collect():
        exact.setdefault(r["dt"] // 86400, set()).add((r["lat"], r["lon"]))
    assert len(got) == len(exact)
    for day, est in got.items():
        want = len(exact[(day.toordinal() - 719163)])
        assert est == want if want < 100 else abs(est - want) <= 0.05 * want

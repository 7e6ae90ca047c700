"""Provider forecasts: current response per coordinate, slices, checks and outlooks.

A landed response holds ``hourly`` (entry 0 is the current hour) and
``daily`` (entry 0 is today) arrays.  Slicing happens on the arrays before
any explode, so only the needed entries are materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.functions.buckets import evidence
from nimbus.functions.timefmt import (CLOCK_PATTERN, WEEKDAY_PATTERN, local_date, local_text,
                                      safe_zone)
from nimbus.operators import bayes as nb

FORECAST_COLUMNS = ["lat", "lon", "fetch_id", "fetched_at", "timezone", "hourly", "daily"]
HOURS_AHEAD = 120
ENTRIES_SHOWN = 5


def distinct_responses(forecasts: DataFrame) -> DataFrame:
    """One row per fetch_id (a response landed twice is an identical copy)."""
    return forecasts.dropDuplicates(["fetch_id"])


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Per exact (lat, lon), the response with the greatest fetched_at, then fetch_id.

    Identical copies tie completely and are interchangeable, so no
    de-duplication shuffle is needed before the pick.
    """
    cols = FORECAST_COLUMNS
    best = forecasts.groupBy("lat", "lon").agg(
        F.max_by(F.struct(*cols), F.struct("fetched_at", "fetch_id")).alias("r"))
    return best.select(*[F.col("r")[c].alias(c) for c in cols])


def _entries(arr: Column, n: int) -> Column:
    """Entries 1..n (entry 0 skipped), shorter when the array is short, null stays null."""
    return F.slice(arr, 2, n)


def daily_entries(daily: Column, zone: Column, n: int = ENTRIES_SHOWN) -> Column:
    """array<struct<title, temp, icon>> of the next ``n`` days; null array -> empty."""
    return F.transform(F.coalesce(_entries(daily, n), F.array()), lambda d: F.struct(
        local_text(d["dt"], zone, WEEKDAY_PATTERN).alias("title"),
        d["temp"]["day"].alias("temp"),
        F.get(d["weather"], 0)["icon"].alias("icon")))


def hourly_entries(hourly: Column, zone: Column, n: int = ENTRIES_SHOWN) -> Column:
    """array<struct<title, temp, icon>> of the next ``n`` hours; null array -> empty."""
    return F.transform(F.coalesce(_entries(hourly, n), F.array()), lambda h: F.struct(
        local_text(h["dt"], zone, CLOCK_PATTERN).alias("title"),
        h["temp"].alias("temp"),
        F.get(h["weather"], 0)["icon"].alias("icon")))


def daily_forecast(latest: DataFrame, n: int = ENTRIES_SHOWN) -> DataFrame:
    """One row per day 1..n of each coordinate's current forecast."""
    e = latest.select("lat", "lon", "timezone", F.posexplode(_entries(F.col("daily"), n)))
    return e.select("lat", "lon", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("col")["dt"].alias("dt"),
                    local_text(F.col("col")["dt"], F.col("timezone"), WEEKDAY_PATTERN).alias("title"),
                    F.col("col")["temp"]["day"].alias("temp"),
                    F.get(F.col("col")["weather"], 0)["icon"].alias("icon"))


def hourly_forecast(latest: DataFrame, n: int = ENTRIES_SHOWN) -> DataFrame:
    """One row per hour 1..n of each coordinate's current forecast."""
    e = latest.select("lat", "lon", "timezone", F.posexplode(_entries(F.col("hourly"), n)))
    return e.select("lat", "lon", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("col")["dt"].alias("dt"),
                    local_text(F.col("col")["dt"], F.col("timezone"), CLOCK_PATTERN).alias("title"),
                    F.col("col")["temp"].alias("temp"),
                    F.get(F.col("col")["weather"], 0)["icon"].alias("icon"))


def forecast_payload_check(forecasts: DataFrame, min_entries: int = 6) -> DataFrame:
    """Per distinct response: entry counts, missing readings, hour spacing, usability.

    Copies are removed after the checks, when a row is narrow.
    """
    h = F.col("hourly")
    hc = F.coalesce(F.size(h), F.lit(0))
    dc = F.coalesce(F.size(F.col("daily")), F.lit(0))

    def count_where(pred) -> Column:
        return F.coalesce(F.size(F.filter(h, pred)), F.lit(0))

    spaced = F.when(hc < 2, F.lit(True)).otherwise(F.coalesce(F.forall(
        F.sequence(F.lit(1), hc - 1),
        lambda i: (F.get(h, i)["dt"] - F.get(h, i - 1)["dt"]) == 3600), F.lit(False)))
    return forecasts.select(
        "fetch_id", hc.cast("int").alias("hourly_count"), dc.cast("int").alias("daily_count"),
        count_where(lambda x: x["humidity"].isNull()).cast("int").alias("missing_humidity"),
        count_where(lambda x: x["wind_speed"].isNull()).cast("int").alias("missing_wind"),
        count_where(lambda x: F.coalesce(F.size(x["weather"]) == 0, F.lit(False)))
        .cast("int").alias("empty_weather"),
        spaced.alias("hourly_spaced"),
        ((hc >= min_entries) & (dc >= min_entries) & safe_zone(F.col("timezone")).isNotNull())
        .alias("usable")).dropDuplicates(["fetch_id"])


def hourly_slots(responses: DataFrame, hours: int = HOURS_AHEAD,
                 keep: tuple = ("lat", "lon", "timezone")) -> DataFrame:
    """One row per hourly entry 1..hours of each response, with its raw readings."""
    e = responses.select(*keep, F.posexplode(_entries(F.col("hourly"), hours)))
    c = F.col("col")
    return e.select(*keep, (F.col("pos") + 1).cast("int").alias("slot"), c["dt"].alias("dt"),
                    F.get(c["weather"], 0)["main"].alias("outlook"), c["temp"].alias("temp"),
                    c["humidity"].alias("humidity"), c["wind_speed"].alias("wind_speed"))


def score_slots(slots: DataFrame, model: nb.Model) -> DataFrame:
    """Add laplace ``p_yes`` and ``prediction`` to hourly slot rows."""
    ev = evidence(F.col("outlook"), F.col("temp"), F.col("humidity"), F.col("wind_speed"))
    labels, post = F.col("_labels"), F.col(f"_post_{nb.LAPLACE}")
    return nb.add_scores(slots, model, ev).select(
        *slots.columns, nb.prob_of_label(labels, post, "yes").alias("p_yes"),
        nb.argmax_of(labels, post).alias("prediction"))


def daily_outlook(outlook: DataFrame) -> DataFrame:
    """Hourly outlook rows summarised per coordinate and local calendar day."""
    d = outlook.select("lat", "lon", local_date(F.col("dt"), F.col("timezone")).alias("date"),
                       "p_yes", "prediction")
    return d.groupBy("lat", "lon", "date").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count(F.when(F.col("prediction") == "yes", 1)).alias("yes_hours"),
        F.max("p_yes").alias("max_p_yes"), F.avg("p_yes").alias("mean_p_yes"))


def observed_entries(entries: DataFrame, observed: DataFrame) -> DataFrame:
    """Pair forecast entries with what was observed in their hour.

    An entry pairs with every de-duplicated observation at the same exact
    coordinate whose dt lies in [entry dt, entry dt + 3600).  The range join
    is an equi-join on (lat, lon, hour bucket): an entry is listed under the
    one or two hour buckets its range touches, then the range is checked, so
    no coordinate's rows are ever paired wholesale.  Adds ``observed_temp``
    and ``observed_condition``.

    Both sides grow with their feeds, but the planner takes parsed payloads and
    unpacked arrays for small, so the join is told not to broadcast either.
    """
    hb = F.floor(F.col("dt") / 3600)
    touched = F.when(F.col("dt") % 3600 == 0, F.array(hb)).otherwise(F.array(hb, hb + 1))
    e = entries.filter(F.col("dt").isNotNull()).select("*", F.explode(touched).alias("_hour"))
    o = observed.select("lat", "lon", F.col("dt").alias("_dt"), F.col("temp").alias("observed_temp"),
                        F.col("details").alias("observed_condition"), hb.alias("_hour"))
    return (e.join(o.hint("merge"), ["lat", "lon", "_hour"])
            .filter((F.col("_dt") >= F.col("dt")) & (F.col("_dt") < F.col("dt") + 3600))
            .select(*entries.columns, "observed_temp", "observed_condition"))


def forecast_verification(forecasts: DataFrame, observed: DataFrame,
                          hours: int = HOURS_AHEAD) -> DataFrame:
    """Temperature error and condition hit rate by lead time."""
    entries = hourly_slots(distinct_responses(forecasts), hours, keep=("lat", "lon")).select(
        "lat", "lon", F.col("slot").alias("lead_hours"), "dt", "temp", "outlook")
    hit = F.coalesce(F.col("outlook") == F.col("observed_condition"), F.lit(False)).cast("double")
    return observed_entries(entries, observed).groupBy("lead_hours").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(F.col("observed_temp") - F.col("temp"))).alias("mean_abs_temp_error"),
        F.avg(hit).alias("condition_hit"))


RAINY = ("Rain", "Drizzle", "Thunderstorm")


def rain_accuracy(predicted: DataFrame, observed: DataFrame) -> DataFrame:
    """How well predicted rain matched observed rain, by lead time.

    ``predicted`` has ``lat, lon, lead_hours, dt``, the ``prediction`` (rain if
    ``yes``) and its probability ``p_yes`` (null counts as 0).
    """
    return counted_rain_accuracy(with_observed_rain(predicted, observed))


def with_observed_rain(entries: DataFrame, observed: DataFrame) -> DataFrame:
    """The entries whose hour was observed, with its numbers of ``rainy`` and ``dry`` readings.

    Readings are counted once for all forecasts of an hour, so a busy place costs
    the sum of its forecasts and readings and not their product.
    """
    fell = F.coalesce(F.col("observed_condition").isin(*RAINY), F.lit(False))
    hours = observed_entries(entries.select("lat", "lon", "dt").distinct(), observed).groupBy("lat", "lon", "dt").agg(
        F.count(F.when(fell, 1)).alias("rainy"), F.count(F.when(~fell, 1)).alias("dry"))
    return entries.join(hours.hint("merge"), ["lat", "lon", "dt"]).select(*entries.columns, "rainy", "dry")


def counted_rain_accuracy(entries: DataFrame) -> DataFrame:
    """:func:`rain_accuracy` of predictions that :func:`with_observed_rain` has matched already."""
    said = F.coalesce(F.col("prediction") == "yes", F.lit(False))
    p = F.coalesce("p_yes", F.lit(0.0))
    pairs = F.sum(F.col("rainy") + F.col("dry"))
    total = lambda condition, count: F.sum(F.when(condition, F.col(count)).otherwise(0))
    return entries.groupBy("lead_hours").agg(
        pairs.alias("pairs"), total(said, "rainy").alias("hits"), total(~said, "rainy").alias("misses"),
        total(said, "dry").alias("false_alarms"),
        ((total(said, "rainy") + total(~said, "dry")) / pairs).alias("accuracy"),
        (F.sum(F.col("rainy") * F.pow(p - 1, 2) + F.col("dry") * F.pow(p, 2)) / pairs).alias("brier"))

"""Weather reports: current conditions joined with the current forecast, and
their unit conversions, bands, local times and display text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.functions.timefmt import CLOCK_PATTERN, LOCAL_TIME_PATTERN, local_text
from nimbus.functions.units import (COOL_MAX, IMPERIAL, METRIC, WIND_SUFFIX, band, icon_url, of_units,
                                    speed_in, temp_in, whole_text)
from nimbus.operators.forecasts import daily_entries, hourly_entries
from nimbus.operators.locations import name_key, resolve_requests

REPORT_CURRENT = ["lat", "lon", "temp", "feels_like", "temp_min", "temp_max", "humidity", "name",
                  "dt", "country", "sunrise", "sunset", "details", "icon", "speed"]
TEMPS = ["temp", "feels_like", "temp_min", "temp_max"]
DEFAULT_ICON_BASE = "https://openweathermap.org/img/wn"


def weather_report(current: DataFrame, latest_fc: DataFrame) -> DataFrame:
    """Current conditions plus time zone and next five days and hours, per location.

    Both sides hold one row per exact (lat, lon); locations missing from
    either side give no row.
    """
    fc = latest_fc.select("lat", "lon", "timezone",
                          daily_entries(F.col("daily"), F.col("timezone")).alias("daily"),
                          hourly_entries(F.col("hourly"), F.col("timezone")).alias("hourly"))
    return current.select(*REPORT_CURRENT).join(fc, ["lat", "lon"], "inner")


def _converted(df: DataFrame, units_col, extra: list) -> DataFrame:
    u = units_col
    return df.select(*extra, *[temp_in(F.col(c), u).alias(c) for c in TEMPS], "humidity",
                     speed_in(F.col("speed"), u).alias("speed"))


def both_units(df: DataFrame) -> DataFrame:
    """Two rows per input row, ``units`` metric and imperial."""
    return df.select("*", F.explode(F.array(F.lit(METRIC), F.lit(IMPERIAL))).alias("units"))


def convert_units(current: DataFrame) -> DataFrame:
    """Current conditions of each location in metric and in imperial units."""
    return _converted(both_units(current), F.col("units"), ["lat", "lon", "units"])


def temperature_band(converted: DataFrame) -> DataFrame:
    return converted.select("lat", "lon", "units", "temp",
                            band(F.col("temp"), F.col("units")).alias("band"))


def local_times(report: DataFrame) -> DataFrame:
    """Observation time, sunrise and sunset as text in each report's own zone."""
    z = F.col("timezone")
    return report.select("lat", "lon", "timezone",
                         local_text(F.col("dt"), z, LOCAL_TIME_PATTERN).alias("local_time"),
                         local_text(F.col("sunrise"), z, CLOCK_PATTERN).alias("sunrise_local"),
                         local_text(F.col("sunset"), z, CLOCK_PATTERN).alias("sunset_local"))


def _convert_entries(entries, units):
    return F.transform(entries, lambda e: e.withField("temp", temp_in(e["temp"], units)))


def deg(x: Column) -> Column:
    return F.concat(whole_text(x), F.lit("°"))


def display_report(report: DataFrame, icon_base: str = DEFAULT_ICON_BASE) -> DataFrame:
    """Dashboard-ready text per report and unit system."""
    r = both_units(report)
    u = F.col("units")

    def entries(col):
        return F.transform(col, lambda e: F.struct(
            e["title"].alias("title"), deg(temp_in(e["temp"], u)).alias("temp_text"),
            icon_url(icon_base, e["icon"]).alias("icon_url")))

    return r.select(
        "lat", "lon", "units",
        F.concat(F.col("name"), F.lit(", "), F.col("country")).alias("place"),
        deg(temp_in(F.col("temp"), u)).alias("temp_text"),
        deg(temp_in(F.col("feels_like"), u)).alias("feels_like_text"),
        deg(temp_in(F.col("temp_max"), u)).alias("high_text"),
        deg(temp_in(F.col("temp_min"), u)).alias("low_text"),
        F.concat(F.col("humidity").cast("string"), F.lit("%")).alias("humidity_text"),
        F.concat(whole_text(speed_in(F.col("speed"), u)), of_units(WIND_SUFFIX, u)).alias("wind_text"),
        icon_url(icon_base, F.col("icon")).alias("icon_url"),
        entries(F.col("daily")).alias("daily"), entries(F.col("hourly")).alias("hourly"))


def watchlist_reports(report: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Reports of the watchlist cities, one row per (title, matching report)."""
    w = watchlist.select("watch_id", "title", name_key(F.col("title")).alias("_k"))
    r = report.select("lat", "lon", "name", "temp", "details", "icon", "timezone", "daily",
                      "hourly", name_key(F.col("name")).alias("_k"))
    return w.join(r, "_k").select("watch_id", "title", "lat", "lon", "name", "temp", "details",
                                  "icon", "timezone", "daily", "hourly")


def weather_report_batch(requests: DataFrame, places: DataFrame, report: DataFrame,
                         max_km: float = 50.0) -> DataFrame:
    """A full report for every (request, resolved place) that has one, in the request's units."""
    return reports_for(resolve_requests(requests, places, max_km), report)


def _with_report(resolution: DataFrame, report: DataFrame) -> tuple[DataFrame, Column]:
    """Resolved requests joined to their place's report, and the unit system asked for."""
    res = resolution.filter(F.col("location_id").isNotNull())
    rep = report.withColumnRenamed("lat", "plat").withColumnRenamed("lon", "plon")
    return res.join(rep, ["plat", "plon"]), F.coalesce(F.col("units"), F.lit(METRIC))


# Settings of the dashboard, per unit system; the label never changes the number.
PAGE_WIND_LABEL = {METRIC: "km/h", IMPERIAL: "km/h"}


def dashboard_pages(resolution: DataFrame, report: DataFrame, wind_label: dict = PAGE_WIND_LABEL,
                    warm_above: dict = COOL_MAX) -> DataFrame:
    """The finished page, as text, of every (request, resolved place) that has a report.

    ``resolution`` has rows of :func:`resolve_requests`.  A missing value gives
    null text, and a missing temperature a cool background.
    """
    j, u = _with_report(resolution, report)
    z = F.col("timezone")

    def entries(name):
        return F.transform(name, lambda e: F.struct(
            e["title"].alias("title"), deg(temp_in(e["temp"], u)).alias("temp_text"), e["icon"].alias("icon")))

    temps = {"temp": "temp_text", "feels_like": "feels_like_text", "temp_max": "high_text", "temp_min": "low_text"}
    return j.select(
        "request_id", "location_id", u.alias("units"),
        band(temp_in(F.col("temp"), u), u, warm_above).alias("background"),
        local_text(F.col("dt"), z, LOCAL_TIME_PATTERN).alias("local_time"),
        F.concat("name", F.lit(", "), "country").alias("place"), "details", "icon",
        *[deg(temp_in(F.col(c), u)).alias(name) for c, name in temps.items()],
        F.concat(F.col("humidity").cast("string"), F.lit("%")).alias("humidity_text"),
        F.concat(whole_text(speed_in(F.col("speed"), u)), F.lit(" "), of_units(wind_label, u)).alias("wind_text"),
        local_text(F.col("sunrise"), z, CLOCK_PATTERN).alias("sunrise_local"),
        local_text(F.col("sunset"), z, CLOCK_PATTERN).alias("sunset_local"),
        entries("daily").alias("daily"), entries("hourly").alias("hourly"))


def reports_for(resolution: DataFrame, report: DataFrame) -> DataFrame:
    """Reports for resolved requests (rows of :func:`resolve_requests`)."""
    j, u = _with_report(resolution, report)
    return j.select(
        "request_id", "location_id", u.alias("units"), "name", "country",
        *[temp_in(F.col(c), u).alias(c) for c in TEMPS], "humidity",
        speed_in(F.col("speed"), u).alias("speed"), "details", "icon", "dt", "timezone",
        local_text(F.col("dt"), F.col("timezone"), LOCAL_TIME_PATTERN).alias("local_time"),
        _convert_entries(F.col("daily"), u).alias("daily"),
        _convert_entries(F.col("hourly"), u).alias("hourly"))


def unresolved_from(resolution: DataFrame, report: DataFrame) -> DataFrame:
    """Requests whose places have no report, each with why: no_input, unknown_name,
    no_place_nearby or no_report.

    ``resolution`` has rows of :func:`resolve_requests`, and ``report`` one row
    per location.
    """
    reported = report.select(F.col("lat").alias("plat"), F.col("lon").alias("plon"), F.lit(1).alias("reported"))
    per = resolution.join(reported, ["plat", "plon"], "left").groupBy("request_id").agg(
        F.first("kind").alias("kind"), F.count("location_id").alias("resolved"),
        F.count("reported").alias("reports"))
    reason = (F.when(F.col("kind") == "none", "no_input")
              .when((F.col("kind") == "name") & (F.col("resolved") == 0), "unknown_name")
              .when((F.col("kind") == "point") & (F.col("resolved") == 0), "no_place_nearby")
              .otherwise("no_report"))
    return per.filter(F.col("reports") == 0).select("request_id", reason.alias("reason"))

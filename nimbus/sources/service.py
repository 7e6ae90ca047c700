"""The weather service: current conditions and forecasts fetched on the executors.

Requests are de-duplicated and spread over tasks by Spark; each task calls the
service for its share of requests with ``mapInPandas`` (network I/O is the one
place Python runs per request).  A failed call becomes a row with an
``error`` instead of failing the job, and the request URL is built on the
JVM side from the request columns.  The API key is added inside the task and
never stored in a DataFrame.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.sources.tables import DAILY_ENTRY_DDL, HOURLY_ENTRY_DDL

FORECAST_BODY_DDL = (f"timezone STRING, hourly ARRAY<STRUCT<{HOURLY_ENTRY_DDL}>>, "
                     f"daily ARRAY<STRUCT<{DAILY_ENTRY_DDL}>>")
FORECAST_EXCLUDE = "current,minutely,alerts"


# Replies that ask the caller to come back later.
BUSY = (429, 503)
# Replies that a task holds before it hands them on; a forecast has tens of kilobytes.
REPLIES_AT_ONCE = 256


@dataclass(frozen=True)
class WeatherService:
    """How to reach the service.  Templates use ``{base}`` and ``{params}``.

    ``base`` may be an ``http(s)://`` address or a ``file://`` folder of saved
    responses.  ``api_key`` is appended as ``appid`` to http(s) calls only.
    """

    base: str
    api_key: str | None = None
    current_template: str = "{base}/weather?{params}"
    forecast_template: str = "{base}/onecall?{params}"
    timeout_seconds: float = 10.0
    retries: int = 2
    pause_seconds: float = 1.0  # before the first retry of a busy service; doubles each time
    calls_at_once: int = 8  # by each task, which mostly waits for replies

    def url(self, template: str, params: Column) -> Column:
        head, tail = template.replace("{base}", self.base.rstrip("/")).split("{params}")
        return F.concat(F.lit(head), params, F.lit(tail))

    def addressed(self, requests: DataFrame) -> DataFrame:
        """The requests, with the ``address`` to call where that isn't their ``url``."""
        return requests


def _param(name: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(name + "="),
                                              F.url_encode(value.cast("string"))))


def request_params(q: Column, lat: Column, lon: Column, units: Column,
                   extra: dict | None = None) -> Column:
    parts = [_param("q", q), _param("lat", lat), _param("lon", lon), _param("units", units)]
    for k, v in (extra or {}).items():
        parts.append(F.lit(f"{k}={urllib.parse.quote(v, safe=',')}"))
    return F.concat_ws("&", *parts)


def _fetcher(service: WeatherService):
    key, timeout, retries = service.api_key, service.timeout_seconds, service.retries
    pause = service.pause_seconds

    def call(url: str):
        full = url
        if key and url.startswith(("http://", "https://")):
            full = f"{url}&appid={urllib.parse.quote(key)}"
        last = None
        for attempt in range(retries + 1):
            try:
                with urllib.request.urlopen(full, timeout=timeout) as resp:
                    return resp.read(), None
            except urllib.error.HTTPError as e:
                last = f"http {e.code}"
                if e.code not in BUSY:
                    return None, last
                if attempt < retries:
                    time.sleep(pause * 2 ** attempt)
            except Exception as e:
                last = f"{type(e).__name__}: {e}"
        return None, last

    def fetch_batches(batches):
        with ThreadPoolExecutor(service.calls_at_once) as pool:
            for pdf in batches:
                for start in range(0, len(pdf), REPLIES_AT_ONCE):
                    out = pdf.iloc[start:start + REPLIES_AT_ONCE].copy()
                    got = list(pool.map(call, out.pop("address") if "address" in out else out["url"]))
                    out["value"] = [g[0] for g in got]
                    out["error"] = [g[1] for g in got]
                    yield out
    return fetch_batches


def fetch(requests: DataFrame, url: Column, service: WeatherService,
          tasks: int | None = None) -> DataFrame:
    """Call the service once per distinct request row; adds ``url, value, error``.

    The distinct requests are spread over ``tasks`` partitions (by default the
    session's parallelism), so calls run concurrently on all executors
    instead of in however few partitions the de-duplication left.
    """
    req = requests.distinct().withColumn("url", url)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in req.schema.fields)
    req = service.addressed(req).repartition(tasks or requests.sparkSession.sparkContext.defaultParallelism)
    return req.mapInPandas(_fetcher(service), f"{schema}, value BINARY, error STRING")


def fetch_current(requests: DataFrame, service: WeatherService,
                  tasks: int | None = None) -> DataFrame:
    """Current-weather response per distinct (q, lat, lon, units) request.

    A trimmed non-empty name wins over coordinates; a request with neither is
    not sent.  Null units mean metric.
    """
    q = F.when(F.trim(F.col("q")) != "", F.trim(F.col("q")))
    has_pt = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    r = requests.select(q.alias("q"), F.when(q.isNull(), F.col("lat")).alias("lat"),
                        F.when(q.isNull(), F.col("lon")).alias("lon"),
                        F.coalesce(F.col("units"), F.lit("metric")).alias("units"))
    r = r.filter(F.col("q").isNotNull() | has_pt)
    url = service.url(service.current_template,
                      request_params(F.col("q"), F.col("lat"), F.col("lon"), F.col("units")))
    return fetch(r, url, service, tasks)


def fetch_forecasts(locations: DataFrame, service: WeatherService, units: str | Column = "metric",
                    tasks: int | None = None) -> DataFrame:
    """Hourly and daily forecast per distinct coordinate and units, parsed.

    A reply that is no forecast gives null fields and an ``error``.
    """
    r = locations.select("lat", "lon", (F.lit(units) if isinstance(units, str) else units).alias("units")).filter(
        F.col("lat").isNotNull() & F.col("lon").isNotNull())
    url = service.url(service.forecast_template, request_params(
        F.lit(None), F.col("lat"), F.col("lon"), F.col("units"), {"exclude": FORECAST_EXCLUDE}))
    got = fetch(r, url, service, tasks)
    body = F.from_json(F.col("value").cast("string"), FORECAST_BODY_DDL)
    unread = F.col("value").isNotNull() & body["timezone"].isNull() & body["hourly"].isNull() & body["daily"].isNull()
    error = F.coalesce("error", F.when(unread, F.lit("reply is not a forecast")))
    return got.select("lat", "lon", "units", "url", body["timezone"].alias("timezone"),
                      body["hourly"].alias("hourly"), body["daily"].alias("daily"), error.alias("error"))


def fetch_reports(requests: DataFrame, service: WeatherService, path: str, tasks: int | None = None) -> DataFrame:
    """Current weather of each request, and the forecast for the coordinate in that reply.

    Replies are written below the new folder ``path`` before they are used, because a
    live service doesn't answer the same again.  A request without a usable reply
    keeps its row with null forecasts; ``error`` and ``forecast_error`` tell why.
    """
    spark = requests.sparkSession
    fetch_current(requests, service, tasks).write.parquet(f"{path}/current")
    coord = F.from_json(F.col("value").cast("string"), "coord STRUCT<lat: DOUBLE, lon: DOUBLE>")["coord"]
    current = spark.read.parquet(f"{path}/current").withColumns({"found_lat": coord["lat"], "found_lon": coord["lon"]}).drop("url")
    found = current.select(F.col("found_lat").alias("lat"), F.col("found_lon").alias("lon"), "units")
    fetch_forecasts(found, service, F.col("units"), tasks).write.parquet(f"{path}/forecasts")
    forecasts = spark.read.parquet(f"{path}/forecasts").select(
        F.col("lat").alias("found_lat"), F.col("lon").alias("found_lon"), "units", "timezone", "hourly", "daily",
        F.col("error").alias("forecast_error"))
    return current.join(forecasts, ["found_lat", "found_lon", "units"], "left")

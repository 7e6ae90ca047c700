"""Discretisation of raw readings onto the training vocabulary.

The classifier is trained on categories, while observations carry numbers;
these rules map one onto the other.  A null reading stays null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Condition names (exact, case-sensitive) that mean a wet outlook.
RAINY_CONDITIONS = ("Rain", "Drizzle", "Thunderstorm", "Snow")
# Condition names that count as wet weather in the history summaries.
WET_CONDITIONS = ("Rain", "Drizzle", "Thunderstorm")

FEATURES = ("Outlook", "Temp", "Humidity", "Windy")
LABEL = "Play"


@dataclass(frozen=True)
class BucketSpec:
    """Cut points of the discretisation; all comparisons are ``>=`` on the upper bucket."""

    mild_from_c: float = 15.0
    hot_from_c: float = 25.0
    high_humidity_from: float = 70.0
    windy_from_ms: float = 8.0
    sunny: tuple = ("Clear",)
    rainy: tuple = RAINY_CONDITIONS


DEFAULT_BUCKETS = BucketSpec()


def outlook_bucket(condition: Column, spec: BucketSpec = DEFAULT_BUCKETS) -> Column:
    return (F.when(condition.isNull(), F.lit(None).cast("string"))
            .when(condition.isin(*spec.sunny), "Sunny")
            .when(condition.isin(*spec.rainy), "Rainy")
            .otherwise("Overcast"))


def temp_bucket(temp_c: Column, spec: BucketSpec = DEFAULT_BUCKETS) -> Column:
    return (F.when(temp_c.isNull(), F.lit(None).cast("string"))
            .when(temp_c < spec.mild_from_c, "Cool")
            .when(temp_c < spec.hot_from_c, "Mild")
            .otherwise("Hot"))


def humidity_bucket(humidity: Column, spec: BucketSpec = DEFAULT_BUCKETS) -> Column:
    return (F.when(humidity.isNull(), F.lit(None).cast("string"))
            .when(humidity >= spec.high_humidity_from, "High")
            .otherwise("Normal"))


def windy_bucket(speed_ms: Column, spec: BucketSpec = DEFAULT_BUCKETS) -> Column:
    return (F.when(speed_ms.isNull(), F.lit(None).cast("string"))
            .when(speed_ms >= spec.windy_from_ms, "t")
            .otherwise("f"))


def evidence(outlook: Column, temp: Column, humidity: Column, windy: Column,
             spec: BucketSpec = DEFAULT_BUCKETS) -> dict:
    """Training feature name -> bucketed column, for the four raw readings."""
    return {
        "Outlook": outlook_bucket(outlook, spec),
        "Temp": temp_bucket(temp, spec),
        "Humidity": humidity_bucket(humidity, spec),
        "Windy": windy_bucket(windy, spec),
    }


def raw_evidence(outlook: Column, temp: Column, humidity: Column, windy: Column) -> dict:
    """The raw readings as text, matched against the categories as they are.

    Numbers never equal a category, so their counts are 0; this reproduces a
    classifier that skips discretisation.
    """
    return {"Outlook": outlook.cast("string"), "Temp": temp.cast("string"),
            "Humidity": humidity.cast("string"), "Windy": windy.cast("string")}


def bucket_columns(outlook: Column, temp: Column, humidity: Column, windy: Column,
                   spec: BucketSpec = DEFAULT_BUCKETS) -> list[Column]:
    """The four training features, named as in the training table."""
    return [c.alias(f) for f, c in evidence(outlook, temp, humidity, windy, spec).items()]


def is_wet(details: Column) -> Column:
    """True when the condition is wet (exact, case-sensitive); null condition is dry."""
    return F.coalesce(details.isin(*WET_CONDITIONS), F.lit(False))

"""Unit conversion and dashboard text.

Measurements are stored metric (degrees C, m/s).  Imperial is derived:
degrees F = C * 9/5 + 32 and mph = (m/s) / 0.44704.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRIC = "metric"
IMPERIAL = "imperial"
MPS_PER_MPH = 0.44704

# Dashboard band thresholds: at most this temperature is "cool".
COOL_MAX = {METRIC: 20.0, IMPERIAL: 60.0}
WIND_SUFFIX = {METRIC: " m/s", IMPERIAL: " mph"}


def to_fahrenheit(c: Column) -> Column:
    return c * 9.0 / 5.0 + 32.0


def to_mph(ms: Column) -> Column:
    return ms / MPS_PER_MPH


def temp_in(c: Column, units: Column) -> Column:
    """Temperature in the requested units (null units mean metric)."""
    return F.when(units == IMPERIAL, to_fahrenheit(c)).otherwise(c)


def speed_in(ms: Column, units: Column) -> Column:
    return F.when(units == IMPERIAL, to_mph(ms)).otherwise(ms)


def whole_text(x: Column) -> Column:
    """Whole-number text, halves away from zero, keeping '-0': 2.5->'3', -0.4->'-0'."""
    return F.when(x.isNotNull(), F.format_string("%.0f", x))


def of_units(setting: dict, units: Column) -> Column:
    """The value that ``setting`` has for the unit system."""
    return F.when(units == IMPERIAL, F.lit(setting[IMPERIAL])).otherwise(F.lit(setting[METRIC]))


def band(temp: Column, units: Column, cool_max: dict = COOL_MAX) -> Column:
    """'cool' at or below the unit system's threshold or when unknown, else 'warm'."""
    return F.when(temp > of_units(cool_max, units), "warm").otherwise("cool")


def icon_url(base: str, icon: Column) -> Column:
    return F.when(icon.isNotNull(), F.concat(F.lit(base.rstrip("/") + "/"), icon, F.lit("@2x.png")))

"""Parsing and validation of current-weather payloads.

A payload is the UTF-8 JSON body of the weather service's current-weather
response.  Only the fields the jobs use are parsed; unknown fields drop.
``clouds`` is never read inside, so it stays JSON text.

Validation is a set of column expressions over a single ``from_json`` call,
so a bad record becomes a row with a reason instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("coord", T.StructType([
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ])),
    T.StructField("weather", T.ArrayType(T.StructType([
        T.StructField("main", T.StringType()),
        T.StructField("icon", T.StringType()),
    ]))),
    T.StructField("main", T.StructType([
        T.StructField("temp", T.DoubleType()),
        T.StructField("feels_like", T.DoubleType()),
        T.StructField("temp_min", T.DoubleType()),
        T.StructField("temp_max", T.DoubleType()),
        T.StructField("humidity", T.LongType()),
    ])),
    T.StructField("wind", T.StructType([T.StructField("speed", T.DoubleType())])),
    T.StructField("clouds", T.StringType()),
    T.StructField("sys", T.StructType([
        T.StructField("country", T.StringType()),
        T.StructField("sunrise", T.LongType()),
        T.StructField("sunset", T.LongType()),
    ])),
    T.StructField("dt", T.LongType()),
    T.StructField("name", T.StringType()),
])

# Text fields are parsed with their JSON type, which tells text from a number.
_TYPED = {"name": T.VariantType(), "weather": T.ArrayType(T.StructType([
    T.StructField("main", T.VariantType()), T.StructField("icon", T.StringType())]))}

# The payload is parsed as the second of three objects.  The first and the last
# hold a hash of the whole text, so a text can't add objects or close the frame and
# open it again: it would have to contain its own hash.
MARK = "_mark"
PARSE_SCHEMA = T.StructType([
    T.StructField("payloads", T.ArrayType(T.StructType(
        [*(T.StructField(f.name, _TYPED.get(f.name, f.dataType)) for f in PAYLOAD_SCHEMA.fields),
         T.StructField(MARK, T.StringType())]))),
    T.StructField(CORRUPT, T.StringType())])

# Single-quoted strings are accepted as well as double-quoted ones; a field of
# the wrong type (a fraction where a whole number belongs) marks the record
# corrupt instead of silently truncating it.
PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
}

PAYLOAD_FIELDS = [f.name for f in PAYLOAD_SCHEMA.fields]


def payload_text(value: Column) -> Column:
    """Message bytes as text (no re-encoding; validity is checked separately)."""
    return value.cast("string")


def parse_payload(text: Column) -> Column:
    """Parse payload text inside its frame; read it with :func:`payload_struct`."""
    mark = F.concat(F.lit(f'{{"{MARK}":"'), text_mark(text), F.lit('"}'))
    return F.from_json(F.concat(F.lit('{"payloads":['), mark, F.lit(","), text, F.lit(","), mark, F.lit("]}")),
                       PARSE_SCHEMA, PARSE_OPTIONS)


def text_mark(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def framed_payload(parsed: Column) -> Column:
    return F.get(parsed["payloads"], 1)


def payload_struct(parsed: Column) -> Column:
    """The payload with the fields and types of ``PAYLOAD_SCHEMA``."""
    payload = framed_payload(parsed)
    fields = {
        "name": payload["name"].cast("string"),
        "weather": F.transform(payload["weather"], lambda w: F.struct(
            w["main"].cast("string").alias("main"), w["icon"].alias("icon"))),
    }
    return F.struct(*[fields.get(f, payload[f]).alias(f) for f in PAYLOAD_FIELDS])


def is_text(value: Column) -> Column:
    """True for a JSON string, false for any other JSON value and for none."""
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def strip_whitespace(text: Column) -> Column:
    """Text without surrounding JSON whitespace (space, tab, carriage return, newline).

    Trimming walks through the whole text, so a text that has nothing to trim is spared it.
    """
    return F.when(text.startswith("{") & text.endswith("}"), text).otherwise(F.btrim(text, F.lit(" \t\r\n")))


def reject_reason(value: Column, text: Column, parsed: Column,
                  trimmed: Column | None = None) -> Column:
    """Why a record is rejected, or null when it is valid.

    Valid means: non-null, valid UTF-8 bytes forming one JSON object (single or
    double quotes); ``weather[0].main`` is non-null text; ``main.temp`` and
    ``wind.speed`` are non-null numbers; ``main.humidity`` and ``dt`` are
    non-null whole numbers.  Unknown fields, extra weather entries and missing
    ``coord``, ``name`` or ``sys`` are fine.
    """
    trimmed = strip_whitespace(text) if trimmed is None else trimmed
    framed, parsed = parsed, framed_payload(parsed)
    marks = [F.get(framed["payloads"], place)[MARK] == text_mark(text) for place in (0, 2)]
    first = F.get(parsed["weather"], 0)
    no_name = parsed["name"].isNull() | F.is_variant_null(parsed["name"])
    return (
        F.when(value.isNull(), F.lit("null value"))
        .when(~F.is_valid_utf8(text), F.lit("invalid utf-8"))
        .when(trimmed == "", F.lit("empty payload"))
        .when(~trimmed.startswith("{") | ~trimmed.endswith("}"), F.lit("not a json object"))
        .when(framed[CORRUPT].isNotNull(), F.lit("malformed json or wrong field type"))
        .when(parsed.isNull() | (F.size(framed["payloads"]) != 3) | ~F.coalesce(marks[0] & marks[1], F.lit(False)),
              F.lit("malformed json"))
        .when(parsed["weather"].isNull(), F.lit("missing weather"))
        .when(F.size(parsed["weather"]) == 0, F.lit("empty weather"))
        .when(~is_text(first["main"]), F.lit("missing condition"))
        .when(~no_name & ~is_text(parsed["name"]), F.lit("name is not text"))
        .when(parsed["main"].isNull(), F.lit("missing main"))
        .when(parsed["main"]["temp"].isNull(), F.lit("missing temp"))
        .when(parsed["main"]["humidity"].isNull(), F.lit("missing humidity"))
        .when(parsed["wind"].isNull(), F.lit("missing wind"))
        .when(parsed["wind"]["speed"].isNull(), F.lit("missing wind speed"))
        .when(parsed["dt"].isNull(), F.lit("missing dt"))
    )

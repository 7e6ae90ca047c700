"""Rain models per place: fitted from each place's own labelled history.

A place's weather and seasons differ from the next one's, so each place gets
its own categorical Naive Bayes model, with the calendar month as a fifth
feature.  All models are fitted in one pass and kept in one set of tables; a
place without history uses the model of all places together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions.buckets import FEATURES, evidence, is_wet
from nimbus.operators import bayes as nb
from nimbus.operators.forecasts import HOURS_AHEAD, hourly_slots

RAIN = "Rain"
RAIN_FEATURES = (*FEATURES, "Month")
POST = f"_post_{nb.LAPLACE}"


@dataclass(frozen=True)
class RainModels:
    """The model of all places and those of the places with history."""

    everywhere: nb.Model
    own: nb.Model


def with_month(history: DataFrame) -> DataFrame:
    return history.withColumn("Month", F.month("date").cast("string"))


def fit_rain_models(history: DataFrame, path: str) -> RainModels:
    """Fit on labelled days and write both sets of tables below the new folder ``path``."""
    days = with_month(history)
    return RainModels(nb.save_model(days, f"{path}/everywhere", RAIN_FEATURES, RAIN),
                      nb.save_model(days, f"{path}/places", RAIN_FEATURES, RAIN, ("location_id",)))


def _verdict(labels: str) -> tuple[Column, Column]:
    """Probability of rain and whether rain is likelier than anything else; null without a model."""
    known = F.size(labels) > 0
    p = F.coalesce(nb.prob_of_label(labels, POST, "yes"), F.lit(0.0))
    return F.when(known, p), F.when(known, nb.leads(labels, POST, "yes"))


def predict_rain(rows: DataFrame, models: RainModels, ev: dict) -> DataFrame:
    """Add ``p_rain`` and ``will_rain`` by the place's own model, or that of all places if it has none.

    ``own_history`` tells which; ``will_rain_everywhere`` is what the model of all
    places says.  ``rows`` has ``location_id``.
    """
    out = rows
    for model, name in ((models.own, "own"), (models.everywhere, "everywhere")):
        p, rain = _verdict("_labels")
        out = nb.add_scores(out, model, ev).select(*out.columns, p.alias(f"_p_{name}"), rain.alias(f"_rain_{name}"))
    return out.select(*rows.columns, F.coalesce("_p_own", "_p_everywhere").alias("p_rain"),
                      F.coalesce("_rain_own", "_rain_everywhere").alias("will_rain"),
                      F.col("_p_own").isNotNull().alias("own_history"),
                      F.col("_rain_everywhere").alias("will_rain_everywhere"))


def place_rain_outlook(places: DataFrame, latest: DataFrame, models: RainModels,
                       hours: int = HOURS_AHEAD) -> DataFrame:
    """Rain for every place and each of its forecast's next ``hours`` hours."""
    of_place = places.select("location_id", "lat", "lon").join(latest.select("lat", "lon", "hourly"), ["lat", "lon"])
    slots = hourly_slots(of_place, hours, keep=("location_id",))
    ev = evidence(F.col("outlook"), F.col("temp"), F.col("humidity"), F.col("wind_speed"))
    month = F.month(F.date_from_unix_date(F.floor(F.col("dt") / 86400).cast("int")))
    return predict_rain(slots, models, ev | {"Month": month}).select(
        "location_id", "slot", "dt", "p_rain", F.col("will_rain").alias("rain"), "own_history")


def backtest(train: DataFrame, test: DataFrame, models: RainModels) -> DataFrame:
    """Per place with test days: how often its own model and that of all places were right.

    ``models`` were fitted on ``train``; both tables hold labelled days.
    """
    days = predict_rain(with_month(test), models, {f: F.col(f) for f in RAIN_FEATURES})
    fell = F.col(RAIN) == "yes"
    right = days.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("tested"),
        F.sum((F.col("will_rain_everywhere") == fell).cast("bigint")).alias("correct_all"),
        F.sum((F.col("will_rain") == fell).cast("bigint")).alias("correct_own"))
    trained = train.groupBy("location_id").agg(F.count(F.lit(1)).alias("trained"))
    return right.join(trained, "location_id", "left").select(
        "location_id", F.coalesce("trained", F.lit(0)).cast("bigint").alias("trained"), "tested", "correct_all",
        "correct_own")


# Scores closer than this are one score.
SAME_SCORE = 1e-9


def calibration(scored: DataFrame) -> tuple[list[float], list[float]]:
    """Steps of the non-decreasing function of ``p_rain`` that is closest to what happened.

    ``scored`` has ``p_rain`` and ``fell``.  Returns the scores at which steps start or
    end, and the function's values there; both are empty without rows.  Scores are
    as many as combinations of feature values, so they are counted before they
    are put in order.
    """
    counts = scored.where("p_rain IS NOT NULL").groupBy("p_rain").agg(
        F.count(F.lit(1)).cast("double").alias("days"), F.sum(F.col("fell").cast("double")).alias("wet"))
    order = Window.orderBy("p_rain")
    starts = F.coalesce(F.col("p_rain") - F.lag("p_rain").over(order) >= SAME_SCORE, F.lit(True))
    merged = (counts.withColumn("starts", starts.cast("int")).withColumn("score", F.sum("starts").over(order))
              .groupBy("score").agg(F.min("p_rain").alias("p_rain"), F.sum("days").alias("days"), F.sum("wet").alias("wet"))
              .select("p_rain", "days", (F.col("wet") / F.col("days")).alias("share")))
    if merged.isEmpty():
        return [], []
    model = IsotonicRegression(featuresCol="p_rain", labelCol="share", weightCol="days").fit(merged)
    return model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()


def calibrated_rain(train: DataFrame, calibrate: DataFrame, test: DataFrame, path: str) -> DataFrame:
    """``location_id, date, p_rain, p_calibrated`` of each test day.

    ``p_rain`` comes from the model of all places, fitted on ``train`` and kept below
    the new folder ``path``; ``p_calibrated`` is how often rain fell on ``calibrate`` at
    such scores.
    """
    model = nb.save_model(with_month(train), path, RAIN_FEATURES, RAIN)
    p, _ = _verdict("_labels")

    def scored(days: DataFrame) -> DataFrame:
        rows = nb.add_scores(with_month(days), model, {f: F.col(f) for f in RAIN_FEATURES})
        return rows.select("location_id", "date", F.coalesce(F.col(RAIN) == "yes", F.lit(False)).alias("fell"), p.alias("p_rain"))

    scores, values = calibration(scored(calibrate))
    if not scores:
        return scored(test).select("location_id", "date", "p_rain", F.lit(None).cast("double").alias("p_calibrated"))
    below = F.size(F.filter(F.lit(scores), lambda s: s < F.col("p_rain") + SAME_SCORE))
    return scored(test).select("location_id", "date", "p_rain", F.when(
        F.col("p_rain").isNotNull(), F.get(F.lit(values), F.greatest(below, F.lit(1)) - 1)).alias("p_calibrated"))


def extended_history(history: DataFrame, places: DataFrame, forecasts: DataFrame, observed: DataFrame) -> DataFrame:
    """The rain history with the days that it lacks and that were both forecast and observed.

    A day's features come from the newest forecast for its noon (UTC) that was
    fetched before the day began, its label from the readings of the day.
    ``observed`` has one row per coordinate and reading time.

    Every table but the places grows with time, and the planner takes parsed and
    unpacked rows for small, so their joins are told not to broadcast.
    """
    date = lambda seconds: F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    labels = (observed.groupBy("lat", "lon", date(F.col("dt")).alias("date"))
              .agg(F.when(F.max(is_wet(F.col("details"))), "yes").otherwise("no").alias(RAIN)))
    noons = F.filter("hourly", lambda h: (F.pmod(h["dt"], F.lit(86400)) == 43200)
                     & (F.timestamp_seconds(h["dt"] - 43200) > F.col("fetched_at")))
    entry = F.col("col")
    best = (forecasts.select("lat", "lon", "fetched_at", "fetch_id", F.posexplode(noons))
            .groupBy("lat", "lon", date(entry["dt"]).alias("date"))
            .agg(F.max_by("col", F.struct("fetched_at", "fetch_id", -F.col("pos"))).alias("h")))
    buckets = evidence(F.get(F.col("h.weather"), 0)["main"], F.col("h.temp"), F.col("h.humidity"), F.col("h.wind_speed"))
    days = (places.select("location_id", "lat", "lon").join(labels.hint("merge").join(best, ["lat", "lon", "date"]), ["lat", "lon"])
            .select("location_id", "date", *[c.alias(f) for f, c in buckets.items()], RAIN))
    return history.unionByName(days.join(history.hint("merge"), ["location_id", "date"], "left_anti"))

"""Batch jobs over the landed tables.

Each function reads what it needs from ``tables_dir`` (one Parquet dataset
per table) and returns a DataFrame; nothing is collected.  Jobs whose product is a table also have
a ``write_*`` form that lands the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.config import run_dir, spread, use_utc
from nimbus.functions.buckets import evidence, is_wet
from nimbus.operators import bayes as nb
from nimbus.operators import forecasts as fc
from nimbus.operators import history as hist
from nimbus.operators import locations as loc
from nimbus.operators import observations as obs
from nimbus.operators import rain
from nimbus.operators import reports as rep
from nimbus.operators import suggestions
from nimbus.operators.cut_points import learned_cut_points as cut_points
from nimbus.operators.point_outlook import point_outlook
from nimbus.operators.rain_tree import rain_feature_tree as feature_tree
from nimbus.sources.topics import Topic, read_topic, write_topic
from nimbus.sources.training import read_training_csv
from nimbus.sources.tables import (LOCATION_REQUESTS, OBSERVATION_FEED, PLACES, PROVIDER_FORECASTS,
                                   RAIN_HISTORY, TRAINING_ROWS, WATCHLIST, read_table)

RECORD_KEY = obs.RECORD_KEY


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, tables_dir, OBSERVATION_FEED))


def _training(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRAINING_ROWS)


def _forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, PROVIDER_FORECASTS)


def land(df: DataFrame, path: str, partition_by: tuple = ()) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return the table read back.

    The path must not exist yet (nothing is ever overwritten).  Reading the
    written table also cuts the lineage, so later use of the result never
    recomputes the job.
    """
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    back = df.sparkSession.read.parquet(path)
    read_types = {f.name: f.dataType.simpleString() for f in back.schema.fields}
    return back.select(*[
        F.col(f.name) if read_types[f.name] == f.dataType.simpleString()
        else F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])


# -- feed: validation and projections ------------------------------------------

def validate_payloads(spark, tables_dir, path: str | None = None):
    """Validity of every feed record, landed in one pass over the feed.

    The table is partitioned by ``valid``; its ``valid=false`` partition is
    the quarantine and keeps each rejected record's key, raw bytes and
    arrival time next to the reason (valid rows carry no bytes).
    """
    feed = _feed(spark, tables_dir)
    c = obs.checked(feed)
    bad = F.col("reject_reason").isNotNull()
    table = c.select(*RECORD_KEY, F.col("reject_reason").isNull().alias("valid"),
                     "reject_reason", F.when(bad, F.col("key")).alias("key"),
                     F.when(bad, F.col("value")).alias("value"), "timestamp")
    landed = land(table, path or f"{run_dir(spark, 'validate_payloads')}/table", ("valid",))
    return landed.select(*RECORD_KEY, "valid", "reject_reason")


def quarantined_records(spark, validation_path: str) -> DataFrame:
    """The rejected records of a landed validation table (reads one partition)."""
    return spark.read.parquet(validation_path).filter(~F.col("valid")).select(
        *RECORD_KEY, "key", "value", "timestamp", "reject_reason")


def land_parsed_observations(spark, tables_dir, path: str) -> DataFrame:
    """Parse the feed once and land the valid observations partitioned by UTC date.

    History and report operators accept the landed table in place of the raw
    feed (``nimbus.operators.observations.valid_parsed`` detects it).
    """
    return land(obs.parsed_table(_feed(spark, tables_dir)), path, ("date",))


def parse_observations(spark, tables_dir):
    """Typed nested records of the valid payloads; unknown fields dropped."""
    return obs.parse_observations(_feed(spark, tables_dir))


def extract_features(spark, tables_dir):
    """The four raw classifier readings and the reading time of each valid record."""
    return obs.extract_features(_feed(spark, tables_dir))


def flatten_current(spark, tables_dir):
    """Each valid record as the fifteen-field current-conditions row."""
    return obs.flatten_current(_feed(spark, tables_dir))


def discretize_features(spark, tables_dir):
    """Each valid record's readings mapped onto the training vocabulary."""
    return obs.discretize_features(_feed(spark, tables_dir))


def latest_conditions(spark, tables_dir):
    """Current conditions per location: its newest valid record."""
    return obs.latest_conditions(_feed(spark, tables_dir))


def observation_dedup(spark, tables_dir):
    """One row per place and reading time: the record that arrived first."""
    return obs.first_arrivals(_feed(spark, tables_dir))


# -- feed: history analytics -----------------------------------------------------

def busiest_locations(spark, tables_dir):
    """Top ten locations by valid records, with their current name."""
    return hist.busiest_locations(_feed(spark, tables_dir))


def approx_distinct_locations_daily(spark, tables_dir):
    """Sketch estimate of distinct locations reporting per UTC day."""
    return hist.approx_distinct_locations_daily(_feed(spark, tables_dir))


def temperature_quantiles_by_country(spark, tables_dir):
    """Approximate median and 90th-percentile temperature per country."""
    return hist.temperature_quantiles_by_country(_feed(spark, tables_dir))


def arrival_lag_stats(spark, tables_dir):
    """Per location: records, mean and max arrival lag, late records."""
    return hist.arrival_lag_stats(_feed(spark, tables_dir))


def reject_report(spark, tables_dir):
    """Per UTC arrival day: records, rejected records and their share."""
    return hist.reject_report(_feed(spark, tables_dir))


def feed_gaps(spark, tables_dir):
    """Outages: neighbouring readings of a place more than two poll intervals apart."""
    return hist.feed_gaps(_feed(spark, tables_dir))


def condition_share(spark, tables_dir):
    """Share of each weather condition per location."""
    return hist.condition_share(_feed(spark, tables_dir))


def daily_location_summary(spark, tables_dir, path: str | None = None):
    """Per location and UTC date summary, written as a table partitioned by date."""
    df = hist.daily_location_summary(_feed(spark, tables_dir))
    out = path or f"{run_dir(spark, 'daily_location_summary')}/table"
    return land(df, out, ("date",))


def rain_onset_events(spark, tables_dir):
    """Readings that turn wet after a dry previous reading."""
    return hist.rain_onset_events(_feed(spark, tables_dir))


def country_conditions(spark, tables_dir):
    """Per country snapshot of current conditions."""
    return hist.country_conditions(latest_conditions(spark, tables_dir))


# -- classifier -------------------------------------------------------------------

def class_priors(spark, tables_dir):
    """Each label's share of the labelled training rows."""
    return nb.class_priors(_training(spark, tables_dir))


def fit_and_save(train: DataFrame, path: str) -> DataFrame:
    """Fit the count model and save it; an unlabelled or empty table is rejected."""
    if nb.labelled_rows(train).limit(1).count() == 0:
        raise nb.EmptyTrainingTable("the training table has no labelled rows")
    return land(nb.fit(train), path)


def naive_bayes_fit(spark, tables_dir, path: str | None = None):
    """Fit the count model from the landed training table and save it."""
    return fit_and_save(_training(spark, tables_dir),
                        path or f"{run_dir(spark, 'naive_bayes_fit')}/model")


def naive_bayes_fit_csv(spark, csv_path: str, path: str) -> DataFrame:
    """Fit the count model from a header CSV training file (all columns text) and save it."""
    return fit_and_save(read_training_csv(spark, csv_path), path)


def likelihood_table(spark, tables_dir):
    """Laplace and add-one likelihoods per feature value and label."""
    return nb.likelihood_table(nb.fit(_training(spark, tables_dir)))


def _bucketed(spark, tables_dir):
    p = obs.valid_parsed(_feed(spark, tables_dir), keep=())
    r = p.select(*RECORD_KEY, *obs.feature_readings(p))
    ev = evidence(r["outlook"], r["temp"], r["humidity"], r["windy"])
    return r, ev


def evidence_likelihoods(spark, tables_dir):
    """Per valid record, label and feature: count and laplace likelihood of the observed value."""
    r, ev = _bucketed(spark, tables_dir)
    return nb.evidence_likelihoods(r, ev, nb.fit_model(_training(spark, tables_dir)), RECORD_KEY)


def class_scores(spark, tables_dir):
    """Unnormalised laplace score of every label for every valid record."""
    r, ev = _bucketed(spark, tables_dir)
    s = nb.scored(r, ev, _training(spark, tables_dir))
    z = s.select(*RECORD_KEY, F.explode(F.arrays_zip(
        F.col("_labels").alias("label"), F.col(f"_ls_{nb.LAPLACE}").alias("log_score"))).alias("z"))
    return z.select(*RECORD_KEY, F.col("z")["label"].alias("label"),
                    F.exp(F.col("z")["log_score"]).alias("score"),
                    F.col("z")["log_score"].alias("log_score"))


def observation_posterior(spark, tables_dir):
    """Posterior class probabilities (both smoothing rules) and prediction per valid record."""
    r, ev = _bucketed(spark, tables_dir)
    s = nb.scored(r, ev, _training(spark, tables_dir), (nb.LAPLACE, nb.ADD_ONE))
    labels = F.col("_labels")
    post = F.col(f"_post_{nb.LAPLACE}")
    post_add = F.col(f"_post_{nb.ADD_ONE}")
    return s.select(*RECORD_KEY, "outlook", "temp", "humidity", "windy",
                    nb.prob_of_label(labels, post, "yes").alias("p_yes"),
                    nb.prob_of_label(labels, post, "no").alias("p_no"),
                    nb.prob_of_label(labels, post_add, "yes").alias("p_yes_add_one"),
                    nb.argmax_of(labels, post).alias("prediction"))


def classifier_confusion(spark, tables_dir):
    """Resubstitution confusion counts of the laplace classifier."""
    return nb.confusion(_training(spark, tables_dir))


def classifier_cross_validation(spark, tables_dir):
    """Five-fold cross-validated accuracy of the laplace classifier."""
    return nb.cross_validate(_training(spark, tables_dir))


def feature_distribution_shift(spark, tables_dir):
    """Share of each bucketed feature value live versus in training."""
    live = obs.discretize_features(_feed(spark, tables_dir))
    return nb.distribution_shift(_training(spark, tables_dir), live)


def training_table_profile(spark, tables_dir):
    """Count of every value of every training column, flagged against the vocabulary."""
    return nb.training_profile(_training(spark, tables_dir))


# -- forecasts ----------------------------------------------------------------------

def latest_forecasts(spark, tables_dir):
    """Current provider response per coordinate, duplicate landings removed."""
    return fc.latest_forecasts(_forecasts(spark, tables_dir))


def daily_forecast(spark, tables_dir):
    """Next five days of each coordinate's current forecast."""
    return fc.daily_forecast(latest_forecasts(spark, tables_dir))


def hourly_forecast(spark, tables_dir):
    """Next five hours of each coordinate's current forecast."""
    return fc.hourly_forecast(latest_forecasts(spark, tables_dir))


def forecast_payload_check(spark, tables_dir, quarantine: str | None = None):
    """Checks of every distinct response; unusable responses go to a quarantine table."""
    pf = _forecasts(spark, tables_dir)
    checks = land(fc.forecast_payload_check(pf), f"{run_dir(spark, 'forecast_checks')}/table")
    bad = fc.distinct_responses(pf).join(checks.filter(~F.col("usable")).select("fetch_id"),
                                         "fetch_id", "left_semi")
    land(bad, quarantine or f"{run_dir(spark, 'quarantine')}/forecasts")
    return checks


def _outlook_with_zone(spark, tables_dir):
    slots = fc.hourly_slots(latest_forecasts(spark, tables_dir))
    return fc.score_slots(slots, nb.fit_model(_training(spark, tables_dir)))


def hourly_outlook(spark, tables_dir, path: str | None = None):
    """Class prediction per coordinate and hour, written as a table."""
    df = _outlook_with_zone(spark, tables_dir).select(
        "lat", "lon", "slot", "dt", "outlook", "temp", "humidity", "wind_speed", "p_yes",
        "prediction")
    return land(df, path or f"{run_dir(spark, 'hourly_outlook')}/table")


def daily_outlook(spark, tables_dir):
    """Hourly outlook summarised per coordinate and local day."""
    return fc.daily_outlook(_outlook_with_zone(spark, tables_dir))


def forecast_verification(spark, tables_dir):
    """Forecast temperature error and condition hit rate by lead time."""
    observed = obs.first_arrivals(_feed(spark, tables_dir))
    return fc.forecast_verification(_forecasts(spark, tables_dir), observed)


def hourly_outlook_accuracy(spark, tables_dir):
    """How often the hourly outlook predicted rain rightly, by lead time.

    The outlook's model is fitted from the rain history here, so its label is
    a weather outcome that the observations can confirm.  Hours are matched with
    observations first, so only those that can be checked are scored, each once.
    """
    slots = fc.hourly_slots(fc.distinct_responses(_forecasts(spark, tables_dir)),
                            keep=("fetch_id", "lat", "lon"))
    model = nb.fit_model(read_table(spark, tables_dir, RAIN_HISTORY), label="Rain")
    checked = fc.with_observed_rain(slots, obs.first_arrivals(_feed(spark, tables_dir)))
    return fc.counted_rain_accuracy(fc.score_slots(checked, model).withColumnRenamed("slot", "lead_hours"))


def outlook_anywhere(spark, tables_dir, path: str | None = None):
    """Temperature and rain of the next five days at any requested point, from the forecasts nearest to it."""
    responses = fc.distinct_responses(_forecasts(spark, tables_dir))
    slots = fc.hourly_slots(responses, F.size("hourly"), keep=("fetch_id", "lat", "lon", "fetched_at"))
    model = nb.fit_model(read_table(spark, tables_dir, RAIN_HISTORY), label="Rain")
    entries = fc.score_slots(slots, model).withColumn("p_rain", F.coalesce("p_yes", F.lit(0.0)))
    return point_outlook(read_table(spark, tables_dir, LOCATION_REQUESTS), entries,
                         path or run_dir(spark, "outlook_anywhere"))


def place_rain_outlook(spark, tables_dir, path: str | None = None):
    """Rain per place and forecast hour by the place's own model; lands models and outlook."""
    out = path or run_dir(spark, "place_rain_outlook")
    models = rain.fit_rain_models(read_table(spark, tables_dir, RAIN_HISTORY), f"{out}/models")
    return land(rain.place_rain_outlook(read_table(spark, tables_dir, PLACES), latest_forecasts(spark, tables_dir),
                                        models), f"{out}/outlook")


def rain_model_backtest(spark, tables_dir, split_date: str = "2025-09-01"):
    """Per place: later days predicted rightly by its own rain model and by one for all places."""
    days = read_table(spark, tables_dir, RAIN_HISTORY).filter(F.col(rain.RAIN).isNotNull())
    before = F.col("date") < F.lit(split_date).cast("date")
    models = rain.fit_rain_models(days.filter(before), f"{run_dir(spark, 'rain_model_backtest')}/models")
    return rain.backtest(days.filter(before), days.filter(~before), models)


def rain_feature_tree(spark, tables_dir, split_date: str = "2025-09-01"):
    """Which weather features depend on one another, and whether knowing it predicts rain better."""
    days = read_table(spark, tables_dir, RAIN_HISTORY).filter(F.col(rain.RAIN).isNotNull())
    before = F.col("date") < F.lit(split_date).cast("date")
    return feature_tree(days.filter(before), days.filter(~before))


def calibrated_rain(spark, tables_dir, calibrate_from: str = "2025-09-01", test_from: str = "2025-12-01"):
    """Rain probabilities of the latest days, corrected by how often rain fell at such scores before."""
    days = read_table(spark, tables_dir, RAIN_HISTORY).filter(F.col(rain.RAIN).isNotNull())
    first, second = (F.col("date") < F.lit(d).cast("date") for d in (calibrate_from, test_from))
    return rain.calibrated_rain(days.filter(first), days.filter(~first & second), days.filter(~second),
                                f"{run_dir(spark, 'calibrated_rain')}/model")


def rain_history_update(spark, tables_dir, path: str | None = None):
    """The rain history extended by new days, each with its forecast and whether rain fell, written as a table."""
    df = rain.extended_history(read_table(spark, tables_dir, RAIN_HISTORY), read_table(spark, tables_dir, PLACES),
                               _forecasts(spark, tables_dir), obs.first_arrivals(_feed(spark, tables_dir)))
    return land(df, path or f"{run_dir(spark, 'rain_history_update')}/table")


def learned_cut_points(spark, tables_dir):
    """Where temperature, humidity and wind are best cut to tell wet from dry weather."""
    rows = obs.first_arrivals(_feed(spark, tables_dir)).withColumn("wet", is_wet(F.col("details")))
    return cut_points(rows, ("temp", "humidity", "speed"), "wet")


# -- locations and reports ------------------------------------------------------------

def city_search(spark, tables_dir, name: str = "berlin"):
    """Current conditions of every location named ``name`` (case ignored)."""
    cur = latest_conditions(spark, tables_dir).drop(*RECORD_KEY)
    return loc.city_search(cur, name)


def watchlist_weather(spark, tables_dir):
    """Current conditions of the watchlist cities."""
    cur = latest_conditions(spark, tables_dir).drop(*RECORD_KEY)
    return loc.watchlist_weather(cur, read_table(spark, tables_dir, WATCHLIST))


def weather_at_point(spark, tables_dir, max_km: float = loc.DEFAULT_RADIUS_KM):
    """Each point request resolved to the nearest place within a radius, with its weather."""
    return loc.weather_at_point(read_table(spark, tables_dir, LOCATION_REQUESTS),
                                read_table(spark, tables_dir, PLACES),
                                latest_conditions(spark, tables_dir), max_km)


def place_directory_check(spark, tables_dir):
    """Per place: known zone, has current conditions, has a forecast, shares its name."""
    return loc.place_directory_check(read_table(spark, tables_dir, PLACES),
                                     latest_conditions(spark, tables_dir),
                                     _forecasts(spark, tables_dir).select("lat", "lon"))


def request_time_weather(spark, tables_dir, max_km: float = loc.DEFAULT_RADIUS_KM):
    """The weather that was valid when each request was made, never a later reading."""
    requests = read_table(spark, tables_dir, LOCATION_REQUESTS)
    resolution = loc.resolve_requests(requests, read_table(spark, tables_dir, PLACES), max_km)
    return loc.request_time_weather(resolution, requests, obs.first_arrivals(_feed(spark, tables_dir)))


def place_name_suggestions(spark, tables_dir):
    """Places whose names are within two typing errors of a requested name that is unknown."""
    return suggestions.place_name_suggestions(read_table(spark, tables_dir, LOCATION_REQUESTS),
                                              read_table(spark, tables_dir, PLACES))


def weather_report(spark, tables_dir):
    """Current conditions with time zone and next five days and hours, per location."""
    return rep.weather_report(latest_conditions(spark, tables_dir),
                              latest_forecasts(spark, tables_dir))


def convert_units(spark, tables_dir):
    """Current conditions of each location in metric and imperial units."""
    return rep.convert_units(latest_conditions(spark, tables_dir))


def temperature_band(spark, tables_dir):
    """Cool or warm band of each location's temperature in both unit systems."""
    return rep.temperature_band(convert_units(spark, tables_dir))


def local_times(spark, tables_dir):
    """Observation time, sunrise and sunset as local text per report."""
    return rep.local_times(weather_report(spark, tables_dir))


def display_report(spark, tables_dir, icon_base: str = rep.DEFAULT_ICON_BASE,
                   path: str | None = None):
    """Dashboard text per report and unit system, written as a serving table."""
    df = rep.display_report(weather_report(spark, tables_dir), icon_base)
    return land(df, path or f"{run_dir(spark, 'display_report')}/table")


def watchlist_reports(spark, tables_dir):
    """Full reports of the watchlist cities."""
    return rep.watchlist_reports(weather_report(spark, tables_dir),
                                 read_table(spark, tables_dir, WATCHLIST))


def _report_batch(spark, tables_dir, max_km):
    return rep.weather_report_batch(read_table(spark, tables_dir, LOCATION_REQUESTS),
                                    read_table(spark, tables_dir, PLACES),
                                    weather_report(spark, tables_dir), max_km)


def weather_report_batch(spark, tables_dir, max_km: float = loc.DEFAULT_RADIUS_KM,
                         path: str | None = None):
    """A report for every answerable request, written as a serving table."""
    df = _report_batch(spark, tables_dir, max_km)
    return land(df, path or f"{run_dir(spark, 'weather_report_batch')}/table")


def dashboard_pages(spark, tables_dir, wind_label: dict = rep.PAGE_WIND_LABEL, warm_above: dict = rep.COOL_MAX,
                    path: str | None = None):
    """The finished dashboard page, as text, of every answerable request, written as a table."""
    res = loc.resolve_requests(read_table(spark, tables_dir, LOCATION_REQUESTS),
                               read_table(spark, tables_dir, PLACES), loc.DEFAULT_RADIUS_KM)
    df = rep.dashboard_pages(res, weather_report(spark, tables_dir), wind_label, warm_above)
    return land(df, path or f"{run_dir(spark, 'dashboard_pages')}/table")


def answer_requests(spark, tables_dir, out_dir: str, max_km: float = loc.DEFAULT_RADIUS_KM):
    """Answer every request in one run: lands ``reports`` and ``unresolved`` under ``out_dir``.

    The request resolution (with its radius join) and the per-location
    report are each computed once and landed, so both outputs read them
    instead of recomputing them.  Returns (reports, unresolved).
    """
    requests = read_table(spark, tables_dir, LOCATION_REQUESTS)
    places = read_table(spark, tables_dir, PLACES)
    res = land(loc.resolve_requests(requests, places, max_km), f"{out_dir}/_resolution")
    report = land(weather_report(spark, tables_dir), f"{out_dir}/_report")
    answered = land(rep.reports_for(res, report), f"{out_dir}/reports")
    unresolved = land(rep.unresolved_from(res, report), f"{out_dir}/unresolved")
    return answered, unresolved


def request_answers(spark, tables_dir, out_dir: str | None = None):
    """Both outputs of :func:`answer_requests` together.

    Reports have a null ``reason``; a request without any report has one row
    with its reason and nothing else.
    """
    reports, unresolved = answer_requests(spark, tables_dir, out_dir or run_dir(spark, "answer_requests"))
    first = ["request_id", "location_id", "reason"]
    return (reports.unionByName(unresolved, allowMissingColumns=True)
            .select(*first, *[c for c in reports.columns if c not in first]))


def unresolved_requests(spark, tables_dir, max_km: float = loc.DEFAULT_RADIUS_KM):
    """Requests that get no report, each with the reason."""
    res = loc.resolve_requests(read_table(spark, tables_dir, LOCATION_REQUESTS),
                               read_table(spark, tables_dir, PLACES), max_km)
    return rep.unresolved_from(res, weather_report(spark, tables_dir))


# -- topics -----------------------------------------------------------------------------

def publish_observations(spark, tables_dir, topic=None):
    """Write every valid payload to the observations topic unkeyed; return the topic read back.

    Without a ``topic`` a file topic under the shared checkpoint folder is used.
    """
    topic = topic or Topic(path=f"{run_dir(spark, 'publish_observations')}/observations")
    valid = obs.checked(_feed(spark, tables_dir)).filter(F.col("reject_reason").isNull())
    write_topic(valid.select("value"), topic)
    return read_topic(spark, topic).select("key", "value")

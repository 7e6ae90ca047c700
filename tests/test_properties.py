"""Properties: partitioning does not change results; probabilities sum to 1."""

import pytest
from pyspark.sql import functions as F

from nimbus.operators import history as hist
from nimbus.operators import observations as obs
from nimbus.plans import batch
from tests import compare

JOBS = [obs.latest_conditions, obs.first_arrivals, hist.feed_gaps, hist.rain_onset_events,
        hist.busiest_locations, hist.daily_location_summary, hist.arrival_lag_stats]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_partitioning_does_not_matter(spark, sf001, job):
    feed = spark.read.parquet(f"{sf001}/observation_feed.parquet")
    one = job(feed.coalesce(1))
    many = job(feed.repartition(7, "offset"))
    assert compare.same(compare.spark_rows(one), compare.spark_rows(many))


def test_priors_and_posteriors_sum_to_one(spark, sf001):
    pri = batch.class_priors(spark, sf001).agg(F.sum("prior")).first()[0]
    assert pri == pytest.approx(1.0)
    post = batch.observation_posterior(spark, sf001)
    bad = post.filter(F.abs(F.col("p_yes") + F.col("p_no") - 1) > 1e-9).count()
    assert bad == 0

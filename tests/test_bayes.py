"""Classifier: golden scores, smoothing rules and edge cases."""

import math

import pytest
from pyspark.sql import functions as F

from nimbus.operators import bayes as nb

TRAIN_DDL = "Outlook string, Temp string, Humidity string, Windy string, Play string"

# Made up for the tests: 6 days with play and 4 without.
TRAIN_ROWS = [
    ("Sunny", "Mild", "Normal", "f", "yes"), ("Sunny", "Mild", "Normal", "f", "yes"),
    ("Sunny", "Cool", "Normal", "f", "yes"), ("Sunny", "Hot", "High", "t", "yes"),
    ("Overcast", "Mild", "Normal", "f", "yes"), ("Overcast", "Cool", "High", "f", "yes"),
    ("Rainy", "Cool", "High", "t", "no"), ("Rainy", "Cool", "High", "t", "no"),
    ("Rainy", "Hot", "High", "f", "no"), ("Sunny", "Hot", "Normal", "t", "no"),
]


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(TRAIN_ROWS, TRAIN_DDL)


LABELS, POST, POST_ADD = "_labels", "_post_laplace", "_post_add_one"


def score(spark, model, evidence_rows):
    ev = spark.createDataFrame([(i, *r) for i, r in enumerate(evidence_rows)],
                               "i int, o string, t string, h string, w string")
    columns = {"Outlook": F.col("o"), "Temp": F.col("t"), "Humidity": F.col("h"), "Windy": F.col("w")}
    scored = nb.add_scores(ev, model, columns, (nb.LAPLACE, nb.ADD_ONE))
    return scored.orderBy("i").select(
        nb.prob_of_label(LABELS, POST, "yes").alias("p"), nb.prob_of_label(LABELS, POST_ADD, "yes").alias("p_add"),
        nb.argmax_of(LABELS, POST).alias("pred"), F.col("_ls_add_one").alias("ls_add"), F.col(POST).alias("post")).collect()


def test_priors(spark, train):
    got = {r["label"]: (r["n"], r["prior"]) for r in nb.class_priors(train).collect()}
    assert got == {"yes": (6, 0.6), "no": (4, 0.4)}


def product(prior, *factors):
    return prior * math.prod(factors)


# Evidence, then the products for "no" and "yes" with each smoothing rule, by hand
# from the rows above: the laplace rule adds the feature's number of values below.
GOLDEN = [
    (("Rainy", "Cool", "High", "t"),
     (product(0.4, 4 / 7, 3 / 7, 4 / 6, 4 / 6), product(0.6, 1 / 9, 3 / 9, 3 / 8, 2 / 8)),
     (product(0.4, 4 / 4, 3 / 4, 4 / 4, 4 / 4), product(0.6, 1 / 6, 3 / 6, 3 / 6, 2 / 6))),
    (("Sunny", "Mild", "Normal", "f"),
     (product(0.4, 2 / 7, 1 / 7, 2 / 6, 2 / 6), product(0.6, 5 / 9, 4 / 9, 5 / 8, 6 / 8)),
     (product(0.4, 2 / 4, 1 / 4, 2 / 4, 2 / 4), product(0.6, 5 / 6, 4 / 6, 5 / 6, 6 / 6))),
    (("x", "y", "z", "w"),
     (product(0.4, 1 / 7, 1 / 7, 1 / 6, 1 / 6), product(0.6, 1 / 9, 1 / 9, 1 / 8, 1 / 8)),
     (product(0.4, 1 / 4, 1 / 4, 1 / 4, 1 / 4), product(0.6, 1 / 6, 1 / 6, 1 / 6, 1 / 6))),
]


def test_golden_posteriors(spark, train):
    model = nb.fit_model(train)
    rows = score(spark, model, [g[0] for g in GOLDEN])
    for r, (_, laplace, add_one) in zip(rows, GOLDEN):
        assert r["p"] == pytest.approx(laplace[1] / sum(laplace))
        assert r["p_add"] == pytest.approx(add_one[1] / sum(add_one))


def test_add_one_scores_are_the_products(spark, train):
    model = nb.fit_model(train)
    for r, g in zip(score(spark, model, [g[0] for g in GOLDEN]), GOLDEN):
        no, yes = g[2]
        assert math.exp(r["ls_add"][0]) == pytest.approx(no, rel=1e-9)
        assert math.exp(r["ls_add"][1]) == pytest.approx(yes, rel=1e-9)


def test_tie_between_labels_of_different_size_goes_to_the_lowest(spark):
    # Equal scores can differ in the last digits; rounding alone must not decide.
    probs = spark.createDataFrame([([0.4999999999999999, 0.5000000000000001],), ([0.4, 0.6],)], "p array<double>")
    labels = F.array(F.lit("a"), F.lit("b"))
    assert [r[0] for r in probs.select(nb.argmax_of(labels, F.col("p"))).collect()] == ["a", "b"]


def test_null_evidence_gives_prior(spark, train):
    model = nb.fit_model(train)
    r = score(spark, model, [(None, None, None, None)])[0]
    assert r["p"] == pytest.approx(0.6)
    assert r["pred"] == "yes"


def test_fit_table_shape(spark, train):
    fit = {(r["feature"], r["value"], r["label"]): r for r in nb.fit(train).collect()}
    assert len(fit) == 20
    r = fit[("Outlook", "Overcast", "no")]
    assert (r["n"], r["n_label"], r["k"], r["total"]) == (0, 4, 3, 10)


def test_zero_counts_are_listed(spark):
    rows = [("Sunny", "Hot", "High", "f", "yes"), ("Rainy", "Hot", "High", "f", "no")]
    fit = nb.fit(spark.createDataFrame(rows, TRAIN_DDL))
    got = {(r["feature"], r["value"], r["label"]): r["n"] for r in fit.collect()}
    assert got[("Outlook", "Sunny", "no")] == 0
    assert got[("Outlook", "Rainy", "yes")] == 0


def test_one_class_gives_probability_one(spark):
    rows = [("Sunny", "Hot", "High", "f", "yes")] * 3
    model = nb.fit_model(spark.createDataFrame(rows, TRAIN_DDL))
    r = score(spark, model, [("Rainy", "Cool", "Normal", "t")])[0]
    assert r["p"] == pytest.approx(1.0)


def test_three_classes_sum_to_one_and_ties_go_low(spark):
    rows = [("Sunny", "Hot", "High", "f", c) for c in ("b", "a", "c")]
    model = nb.fit_model(spark.createDataFrame(rows, TRAIN_DDL))
    r = score(spark, model, [("Sunny", "Hot", "High", "f")])[0]
    assert sum(r["post"]) == pytest.approx(1.0)
    assert r["pred"] == "a"


def test_tiny_scores_do_not_underflow(spark):
    # Scores of thousands of features: exp(-5000) alone would be 0.
    df = spark.createDataFrame([([-5000.0, -5001.0],), ([-9000.0, -20.0],)], "ls array<double>")
    got = [r[0] for r in df.select(nb.posterior(F.col("ls"))).collect()]
    assert got[0] == pytest.approx([1 / (1 + math.exp(-1)), 1 / (1 + math.e)])
    assert got[1] == pytest.approx([0.0, 1.0])


def test_many_features(spark):
    names = [f"f{i}" for i in range(30)]
    rows = [tuple(["v"] * 30 + ["yes"]), tuple(["w"] * 30 + ["no"]), tuple(["v"] * 30 + ["no"])]
    train = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in names) + ", Play string")
    model = nb.fit_model(train, names)
    for r in nb.add_scores(train, model, {f: F.col(f) for f in names}).select("f0", F.col(POST).alias("p")).collect():
        # By hand: "v" has likelihood 2/3 for yes and 2/4 for no, "w" 1/3 and 2/4.
        yes, no = (1 / 3 * (2 / 3 if r["f0"] == "v" else 1 / 3) ** 30), 2 / 3 * 0.5 ** 30
        assert r["p"] == pytest.approx([no / (yes + no), yes / (yes + no)])


def test_null_labels_and_values_are_skipped(spark):
    rows = [("Sunny", None, "High", "f", "yes"), ("Rainy", "Hot", None, "t", None),
            (None, "Hot", "High", "t", "no")]
    fit = nb.fit(spark.createDataFrame(rows, TRAIN_DDL)).collect()
    assert {r["total"] for r in fit} == {2}
    temp_yes = [r for r in fit if r["feature"] == "Temp" and r["label"] == "yes"]
    assert all(r["n_label"] == 0 for r in temp_yes)


def test_empty_training_table_is_rejected(spark):
    rows = [("Sunny", "Hot", "High", "f", None)]
    with pytest.raises(nb.EmptyTrainingTable):
        nb.fit_model(spark.createDataFrame(rows, TRAIN_DDL))


def test_small_models_are_broadcast(spark, train):
    model = nb.fit_model(train)
    ev = spark.range(10).select(F.lit("Sunny").alias("o"), F.col("id").cast("string").alias("t"))
    plan = nb.add_scores(ev, model, {"Outlook": F.col("o"), "Temp": F.col("t")})
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in text and "hashpartitioning" not in text and "Python" not in text


def test_models_of_any_size_score_the_same_way(spark):
    """100,000 values of one feature, each seen once: every second one with yes."""
    train = spark.range(100_000).select(
        F.concat(F.lit("v"), "id").alias("Outlook"), F.lit("Mild").alias("Temp"), F.lit("High").alias("Humidity"),
        F.lit(None).cast("string").alias("Windy"), F.when(F.col("id") % 2 == 0, "yes").otherwise("no").alias("Play"))
    model = nb.fit_model(train)
    rows = score(spark, model, [("v0", "Mild", "High", "t"), ("v99999", "Mild", None, None), ("new", None, None, "f")])
    assert [r["p"] for r in rows] == pytest.approx([2 / 3, 1 / 3, 1 / 2])
    assert [r["pred"] for r in rows] == ["yes", "no", "no"]


def test_one_model_per_group(spark):
    rows = [(1, "Sunny", "yes"), (1, "Sunny", "yes"), (1, "Rainy", "no"), (2, "Sunny", "no"), (2, None, "no")]
    train = spark.createDataFrame(rows, "place int, Outlook string, Play string")
    model = nb.fit_model(train, ["Outlook"], by=("place",))
    days = spark.createDataFrame([(1, "Sunny"), (1, "Foggy"), (1, None), (2, "Sunny"), (3, "Sunny")],
                                 "place int, o string")
    got = {(r["place"], r["o"]): r["p"] for r in nb.add_scores(days, model, {"Outlook": F.col("o")}).select(
        "place", "o", nb.prob_of_label(LABELS, POST, "yes").alias("p")).collect()}
    yes, no = 2 / 3 * 3 / 4, 1 / 3 * 1 / 3
    assert got[1, "Sunny"] == pytest.approx(yes / (yes + no))
    yes, no = 2 / 3 * 1 / 4, 1 / 3 * 1 / 3
    assert got[1, "Foggy"] == pytest.approx(yes / (yes + no))
    assert got[1, None] == pytest.approx(2 / 3)
    assert got[2, "Sunny"] is None and got[3, "Sunny"] is None  # no yes, and no model


def test_a_label_leads_only_without_a_tie(spark):
    df = spark.createDataFrame([([0.5, 0.5],), ([0.4, 0.6],), ([0.6, 0.4],)], "p array<double>")
    labels = F.array(F.lit("yes"), F.lit("zero"))
    assert [r[0] for r in df.select(nb.leads(labels, F.col("p"), "yes")).collect()] == [False, False, True]
    assert not df.select(nb.leads(labels, F.col("p"), "no")).first()[0]


def test_cross_validation_folds(spark, sf001):
    from nimbus.plans import batch
    rows = batch.classifier_cross_validation(spark, sf001).collect()
    n = sum(r["n_test"] for r in rows)
    labelled = spark.read.parquet(f"{sf001}/training_rows.parquet").filter("Play is not null").count()
    assert sorted(r["fold"] for r in rows) == [1, 2, 3, 4, 5]
    assert n == labelled
    sizes = [r["n_test"] for r in rows]
    assert max(sizes) - min(sizes) <= 0.01 * n
    conf = batch.classifier_confusion(spark, sf001).collect()
    resub = sum(r["n"] for r in conf if r["actual"] == r["predicted"]) / labelled
    mean_acc = sum(r["accuracy"] for r in rows) / 5
    assert abs(mean_acc - resub) <= 0.03


def test_unbucketed_readings_only_match_categories(spark, train):
    from nimbus.functions.buckets import raw_evidence
    model = nb.fit_model(train)
    ev_df = spark.createDataFrame([("Rainy", 21.5, 83, 3.1)], "o string, t double, h bigint, w double")
    ev = raw_evidence(F.col("o"), F.col("t"), F.col("h"), F.col("w"))
    got = nb.add_scores(ev_df, model, ev).select(nb.prob_of_label(LABELS, POST, "yes")).first()[0]
    # Only Outlook matches a category; the three numbers are unseen values.
    want = score(spark, model, [("Rainy", "x", "y", "z")])[0]["p"]
    assert got == pytest.approx(want)

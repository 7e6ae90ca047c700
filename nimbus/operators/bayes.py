"""Categorical Naive Bayes with distributed aggregations.

Fitting is one ``groupBy(feature, value, label).count()`` over the training
table (partially aggregated on every task, so the shuffle carries only the
vocabulary).  The fitted model is kept as tables: one small table per feature
with the likelihoods of each value, and one row with the classes.

Scoring left-joins every record to its value's row in each feature's table.
That is the same for batch tables and streams and for models of any size: the
tables are written before they are used, so the planner knows their sizes and
broadcasts the small ones, and features with few values are never shuffled on.
There is one join a feature.

``by`` fits a separate model for each combination of those columns (a place, a
fold), all in the same pass.

Notation: ``n`` counts labelled rows with a label and feature value,
``n_label`` rows of the label whose feature is non-null, ``k`` the feature's
number of distinct non-null values and ``total`` the labelled rows.
``laplace`` likelihood is ``(n + 1) / (n_label + k)``; ``add_one`` is
``(n + 1) / n_label``, whose values for one feature can sum above 1.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.config import run_dir
from nimbus.functions.buckets import FEATURES, LABEL
from nimbus.sources.files import path_exists

LAPLACE = "laplace"
ADD_ONE = "add_one"


class EmptyTrainingTable(ValueError):
    """The training table has no rows with a label."""


def labelled_rows(train: DataFrame, label: str = LABEL) -> DataFrame:
    return train.filter(F.col(label).isNotNull())


def value_counts(train: DataFrame, features=FEATURES, label: str = LABEL, by: tuple = ()) -> DataFrame:
    """(by, feature, value, label, n) over labelled rows; null feature values are skipped."""
    long = labelled_rows(train, label).select(
        *by, F.col(label).alias("label"),
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string")
                                    .alias("value")) for f in features])))
    return (long.filter(F.col("value").isNotNull())
            .groupBy(*by, "feature", "value", "label").agg(F.count(F.lit(1)).alias("n")))


def class_counts(train: DataFrame, label: str = LABEL, by: tuple = ()) -> DataFrame:
    return labelled_rows(train, label).groupBy(*by, F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("n"))


def class_priors(train: DataFrame, label: str = LABEL) -> DataFrame:
    """(label, n, prior): each label's share of the labelled rows, unsmoothed."""
    totals = class_counts(train, label)
    total = totals.select(F.sum("n")).scalar()
    return totals.select("label", "n", (F.col("n") / total).alias("prior"))


def _with_group(df: DataFrame, groups: DataFrame, by: tuple) -> DataFrame:
    """Add the columns of each row's group; without ``by`` there is one group for all rows."""
    if by:
        return df.join(groups, list(by), "left")
    one = df.select("*", groups.select(F.struct("*")).scalar().alias("_group"))
    return one.select(*df.columns, *[F.col("_group")[c].alias(c) for c in groups.columns])


def _group_table(counts: DataFrame, classes: DataFrame, by: tuple) -> DataFrame:
    """One row a group: ``labels`` in order, their rows ``n_class``, and per feature ``k`` and ``n_label``."""
    per_group = classes.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("label", "n"))).alias("c"))
    n_label = counts.groupBy(*by, "feature", "label").agg(F.sum("n").alias("n")).groupBy(*by, "feature").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("n_label"))
    k = counts.groupBy(*by, "feature").agg(F.count_distinct("value").alias("k"))
    features = n_label.join(k, [*by, "feature"]).groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct("feature", F.struct("k", "n_label")))).alias("f"))
    both = _with_group(per_group, features, by).select(*by, "f", F.col("c.label").alias("labels"),
                                                       F.col("c.n").alias("n_class"))
    # n_label in the order of the labels, 0 where a label has no value of the feature.
    return both.select(*by, "labels", "n_class", F.transform_values("f", lambda _, v: F.struct(
        v["k"].alias("k"), F.transform("labels", lambda c: F.coalesce(F.try_element_at(v["n_label"], c), F.lit(0)))
        .alias("n_label"))).alias("features"))


def _value_table(counts: DataFrame, groups: DataFrame, by: tuple) -> DataFrame:
    """(by, feature, value) with the aligned arrays ``labels``, ``n`` and ``n_label``, and ``k``."""
    per_value = counts.groupBy(*by, "feature", "value").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("by_label"))
    g = _with_group(per_value, groups, by)
    stats = F.try_element_at("features", F.col("feature"))
    return g.select(*by, "feature", "value", "labels", "n_class", F.transform("labels", lambda c: F.coalesce(
        F.try_element_at("by_label", c), F.lit(0)).cast("bigint")).alias("n"),
        stats["n_label"].alias("n_label"), stats["k"].alias("k"))


def fit(train: DataFrame, features=FEATURES, label: str = LABEL) -> DataFrame:
    """The count model: one row per (feature, value, label), zero counts included.

    Columns ``feature, value, label, n, n_label, k, total``.
    """
    counts = value_counts(train, features, label)
    values = _value_table(counts, _group_table(counts, class_counts(train, label), ()), ())
    total = F.aggregate("n_class", F.lit(0).cast("bigint"), lambda a, n: a + n)
    rows = values.select("feature", "value", "k", total.alias("total"),
                         F.inline(F.arrays_zip(F.col("labels").alias("label"), "n", "n_label")))
    return rows.select("feature", "value", "label", "n", F.col("n_label").cast("bigint").alias("n_label"),
                       F.col("k").cast("bigint").alias("k"), "total")


def likelihood_table(model: DataFrame) -> DataFrame:
    """Both smoothing rules for every (feature, value, label) of a fitted model."""
    return model.select(
        "feature", "value", "label", "n",
        F.try_divide(F.col("n") + 1, F.col("n_label") + F.col("k")).alias("likelihood_laplace"),
        F.try_divide(F.col("n") + 1, F.col("n_label")).alias("likelihood_add_one"))


@dataclass(frozen=True)
class Model:
    """A fitted model as written tables.

    ``groups`` has one row a group (one in all without ``by``): its labels and
    their row counts, and per feature the counts that unseen values need.
    ``values`` has a table for each feature that has values.
    """

    groups: DataFrame
    values: dict
    by: tuple = ()


def save_model(train: DataFrame, path: str, features=FEATURES, label: str = LABEL,
               by: tuple = ()) -> Model:
    """Fit and write the model's tables to the new folder ``path``.

    Without any labelled row the model has no labels, and its scores are empty.
    """
    spark = train.sparkSession
    counts = value_counts(train, features, label, by)
    _group_table(counts, class_counts(train, label, by), by).write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")
    # Folders by the feature's position: its name may hold characters that a path cannot.
    position = F.array_position(F.array(*[F.lit(f) for f in features]), F.col("feature")) - 1
    (_value_table(counts, groups, by).select(*by, "feature", "value", "n", "n_label", "k",
                                             position.alias("position"))
     .write.partitionBy("position").parquet(f"{path}/values"))
    return load_model(spark, path, features, by)


def load_model(spark: SparkSession, path: str, features=FEATURES, by: tuple = ()) -> Model:
    """Read a model that :func:`save_model` wrote with the same ``features`` and ``by``."""
    folders = {f: f"{path}/values/position={i}" for i, f in enumerate(features)}
    return Model(spark.read.parquet(f"{path}/groups"),
                 {f: spark.read.parquet(p) for f, p in folders.items() if path_exists(spark, p)}, tuple(by))


def fit_model(train: DataFrame, features=FEATURES, label: str = LABEL, by: tuple = ()) -> Model:
    """Fit a model for this run, kept under the cluster's shared folder.

    Raises :class:`EmptyTrainingTable` when no row has a label.
    """
    model = save_model(train, run_dir(train.sparkSession, "bayes_model"), features, label, by)
    if model.groups.filter(F.size("labels") > 0).isEmpty():
        raise EmptyTrainingTable("the training table has no labelled rows")
    return model


def _likelihoods(n: Column, n_label: Column, k: Column, rule: str) -> Column:
    return F.zip_with(n, n_label, lambda a, b: F.try_divide(a + 1, b + k if rule == LAPLACE else b))


def _join_values(df: DataFrame, model: Model, ev: dict, columns) -> DataFrame:
    """Left-join the evidence of each record to its values' rows.

    ``ev`` maps a feature to the column of its value.  Adds ``_value_<i>`` and,
    for the i-th feature, ``columns(feature table)`` as ``_<name>_<i>``.
    """
    out = df.select("*", *[c.cast("string").alias(f"_value_{i}") for i, c in enumerate(ev.values())])
    for i, f in enumerate(ev):
        if f in model.values:
            table = model.values[f].select(*model.by, F.col("value").alias(f"_value_{i}"),
                                           *[c.alias(f"_{name}_{i}") for name, c in columns.items()])
            out = out.join(table, [*model.by, f"_value_{i}"], "left")
    return out


def _logs(likelihoods: Column) -> Column:
    return F.transform(likelihoods, lambda p: F.log(p))


def add_scores(df: DataFrame, model: Model, ev: dict, rules: tuple = (LAPLACE,)) -> DataFrame:
    """Add ``_labels``, and per rule ``_ls_<rule>`` (log scores) and ``_post_<rule>`` (posteriors).

    Null evidence is skipped, and so are features without any value in the
    fitted rows.  Records of a group without a model get nulls.
    """
    joined = _join_values(df, model, ev, {r: _logs(_likelihoods(F.col("n"), F.col("n_label"), F.col("k"), r))
                                          for r in rules})
    total = F.aggregate("n_class", F.lit(0).cast("bigint"), lambda a, n: a + n)
    groups = model.groups.select(*model.by, "labels", "n_class", total.alias("total"), "features").select(
        *model.by, F.col("labels").alias("_labels"),
        F.transform("n_class", lambda n: F.log(n / F.col("total"))).alias("_prior"),
        *[F.transform_values("features", lambda _, v: _logs(_likelihoods(
            F.transform(v["n_label"], lambda n: F.lit(0)), v["n_label"], v["k"], r))).alias(f"_unseen_{r}")
          for r in rules])
    grouped = _with_group(joined, groups, model.by)

    def log_scores(rule: str) -> Column:
        # A term is null where the feature says nothing; it is left out of the sum.
        terms = [F.when(F.col(f"_value_{i}").isNotNull(), F.coalesce(
            F.col(f"_{rule}_{i}"), F.try_element_at(f"_unseen_{rule}", F.lit(f))))
            for i, f in enumerate(ev) if f in model.values]
        if not terms:
            return F.col("_prior")
        return F.aggregate(F.array_compact(F.array(*terms)), F.col("_prior"),
                           lambda acc, t: F.zip_with(acc, t, lambda x, y: x + y))

    # Two projections, so that the posterior reads finished log scores.
    staged = grouped.select(*df.columns, "_labels", *[log_scores(r).alias(f"_ls_{r}") for r in rules])
    return staged.select("*", *[posterior(F.col(f"_ls_{r}")).alias(f"_post_{r}") for r in rules])


def scored(df: DataFrame, ev: dict, train: DataFrame, rules: tuple = (LAPLACE,),
           features=FEATURES, label: str = LABEL) -> DataFrame:
    """:func:`add_scores` with a model fitted on ``train``."""
    return add_scores(df, fit_model(train, features, label), ev, rules)


def evidence_likelihoods(records: DataFrame, ev: dict, model: Model, key: list) -> DataFrame:
    """One row per (record, label, non-null feature): n and the laplace likelihood.

    Features are keyed by (feature, value), so equal values of two features
    stay separate factors; unseen values count 0.
    """
    joined = _join_values(records, model, ev, {"n": F.col("n")})
    g = _with_group(joined, model.groups, model.by)
    items = F.array(*[F.when(F.col(f"_value_{i}").isNotNull(), F.struct(
        F.lit(f).alias("feature"), F.col(f"_value_{i}").alias("value"), F.coalesce(
            F.col(f"_n_{i}") if f in model.values else F.lit(None),
            F.transform("labels", lambda _: F.lit(0).cast("bigint"))).alias("n"))) for i, f in enumerate(ev)])
    e = g.select(*key, "labels", "features", F.inline(F.array_compact(items)))
    stats = F.try_element_at("features", F.col("feature"))
    per_label = e.select(*key, "feature", "value", stats["k"].alias("k"), F.inline(F.arrays_zip(
        F.col("labels").alias("label"), "n", stats["n_label"].alias("n_label"))))
    return per_label.select(*key, "label", "feature", "value", "n", F.try_divide(
        F.col("n") + 1, F.coalesce("n_label", F.lit(0)) + F.coalesce("k", F.lit(0))).alias("likelihood"))


def posterior(log_scores: Column) -> Column:
    """Normalise per-label log scores into probabilities.

    ``p_i = 1 / sum_j exp(ls_j - ls_i)``: the j = i term is 1, so the sum
    never underflows to 0, and a term that overflows only drives ``p_i`` to 0.
    Pass a projected column: ``log_scores`` is referenced inside the lambda.
    """
    return F.transform(log_scores, lambda x: 1.0 / F.aggregate(
        log_scores, F.lit(0.0), lambda acc, y: acc + F.exp(y - x)))


# Probabilities this close, relative to the highest, are a tie: sums of the same
# logarithms in another order differ by less.
TIE = 1e-9


def argmax_of(labels: Column, probs: Column) -> Column:
    """The first label whose probability ties with the highest."""
    top = F.array_max(probs)
    pos = F.array_position(F.transform(probs, lambda p: p >= top * (1 - TIE)), True)
    return F.get(labels, (pos - 1).cast("int"))


def prob_of_label(labels: Column, probs: Column, label: str) -> Column:
    """Probability of ``label`` from aligned label and probability arrays (null if absent)."""
    pos = F.array_position(labels, F.lit(label))
    return F.when(pos > 0, F.get(probs, (pos - 1).cast("int")))


def leads(labels: Column, probs: Column, label: str) -> Column:
    """True when ``label`` is more probable than every other label; a tie is false."""
    p = F.coalesce(prob_of_label(labels, probs, label), F.lit(0.0))
    return F.forall(F.zip_with(labels, probs, lambda c, q: (c == label) | (p - q >= TIE)), lambda x: x)


def confusion(train: DataFrame, features=FEATURES, label: str = LABEL) -> DataFrame:
    """Resubstitution confusion counts: every labelled row scored with its own features."""
    ev = {f: F.col(f) for f in features}
    s = scored(labelled_rows(train, label), ev, train, features=features, label=label)
    pred = argmax_of(F.col("_labels"), F.col(f"_post_{LAPLACE}"))
    return (s.select(F.col(label).alias("actual"), pred.alias("predicted"))
            .groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n")))


def assign_folds(rows: DataFrame, folds: int, seed: int) -> DataFrame:
    """Add ``fold`` (1..folds): random within each partition, dealt round-robin.

    Rows are shuffled inside their partition by a seeded random key and then
    dealt to folds in turn, so fold sizes differ by at most the number of
    input partitions, with no global sort or single-task step.
    """
    mid = F.monotonically_increasing_id()
    local = mid.bitwiseAND(F.lit((1 << 33) - 1))
    part = F.shiftright(mid, 33)
    return (rows.sortWithinPartitions(F.rand(seed))
            .withColumn("fold", (F.pmod(local + part, F.lit(folds)) + 1).cast("int")))


def cross_validate(train: DataFrame, folds: int = 5, seed: int = 42, features=FEATURES,
                   label: str = LABEL) -> DataFrame:
    """K-fold accuracy of the laplace classifier.

    Every row counts towards the models of the other folds, which one pass fits
    together, and is scored by its own fold's model.
    """
    rows = assign_folds(labelled_rows(train, label), folds, seed)
    others = F.filter(F.sequence(F.lit(1), F.lit(folds)), lambda k: k != F.col("fold"))
    model = fit_model(rows.select(*features, label, F.explode(others).alias("fold")), features, label, ("fold",))
    s = add_scores(rows, model, {f: F.col(f) for f in features})
    pred = argmax_of(F.col("_labels"), F.col(f"_post_{LAPLACE}"))
    correct = F.coalesce(pred == F.col(label), F.lit(False)).cast("double")
    return s.groupBy("fold").agg(F.count(F.lit(1)).alias("n_test"), F.avg(correct).alias("accuracy"))


def _shares(long: DataFrame) -> DataFrame:
    from pyspark.sql import Window
    per = long.filter(F.col("value").isNotNull()).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"))
    return per.select("feature", "value",
                      (F.col("n") / F.sum("n").over(Window.partitionBy("feature"))).alias("share"))


def _long(df: DataFrame, columns) -> DataFrame:
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"))
        for c in columns])))


def distribution_shift(train: DataFrame, live: DataFrame, features=FEATURES,
                       label: str = LABEL) -> DataFrame:
    """Share of each feature value in live (bucketed) rows versus labelled training rows."""
    t = _shares(_long(labelled_rows(train, label), features)).withColumnRenamed("share", "train_share")
    lv = _shares(_long(live, features)).withColumnRenamed("share", "live_share")
    j = t.join(lv, ["feature", "value"], "full_outer")
    ts = F.coalesce(F.col("train_share"), F.lit(0.0))
    ls = F.coalesce(F.col("live_share"), F.lit(0.0))
    return j.select("feature", "value", ts.alias("train_share"), ls.alias("live_share"),
                    (ls - ts).alias("shift"))


# Expected vocabulary of the training table, per column.
TRAINING_VOCABULARY = {
    "Outlook": ("Overcast", "Rainy", "Sunny"),
    "Temp": ("Cool", "Mild", "Hot"),
    "Humidity": ("High", "Normal"),
    "Windy": ("t", "f"),
    "Play": ("yes", "no"),
}


def training_profile(train: DataFrame, vocabulary: dict = TRAINING_VOCABULARY) -> DataFrame:
    """Count of every value (null included) of every column, flagged against the vocabulary."""
    cols = list(vocabulary)
    long = train.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        for c in cols])))
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    expected = F.lit(False)
    for c, vals in vocabulary.items():
        expected = F.when(F.col("column") == c, F.coalesce(F.col("value").isin(*vals),
                                                          F.lit(False))).otherwise(expected)
    return counts.select("column", "value", "n", expected.alias("expected"))

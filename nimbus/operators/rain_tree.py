"""A rain model that knows which weather features depend on one another.

Naive Bayes treats the features as independent.  Here each feature but one also
depends on another, its parent, so that the features form a tree.  The tree links
the pairs that share the most information once it is known whether rain fell.

Everything is counted over distinct combinations of feature values, so only the
first aggregation reads the rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.operators import bayes as nb
from nimbus.operators.rain import RAIN, RAIN_FEATURES, with_month

ROOT = RAIN_FEATURES[0]


def pair_information(days: DataFrame, features=RAIN_FEATURES, label: str = RAIN) -> DataFrame:
    """``a, b, information``: what each pair of features tells about each other given the label, in nats."""
    pairs = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("string").alias("x"),
                               F.col(b).cast("string").alias("y")) for a, b in combinations(features, 2)])
    counts = (days.select(F.col(label).alias("label"), F.inline(pairs)).where("x IS NOT NULL AND y IS NOT NULL AND label IS NOT NULL")
              .groupBy("a", "b", "x", "y", "label").agg(F.count(F.lit(1)).alias("n")))
    of = lambda *keys: F.sum("n").over(Window.partitionBy("a", "b", *keys))
    n = F.col("n").cast("double")
    return (counts.select("a", "b", (n / of() * F.log(n * of("label") / (of("x", "label") * of("y", "label")))).alias("part"))
            .groupBy("a", "b").agg(F.sum("part").alias("information")))


def feature_tree(information: dict[tuple[str, str], float], features=RAIN_FEATURES, root: str = ROOT) -> dict[str, tuple[str, float]]:
    """Parent and shared information of every feature but the root, with the greatest total.

    The tree grows from the root by the strongest link that leads out of it; ties go
    to the feature that comes first.
    """
    parents: dict[str, tuple[str, float]] = {}
    inside = [root]
    shared = lambda a, b: information.get((a, b), information.get((b, a), 0.0))
    while len(inside) < len(features):
        parent, child = max(((a, b) for a in inside for b in features if b not in inside), key=lambda link: shared(*link))
        parents[child] = parent, shared(parent, child)
        inside.append(child)
    return parents


def _evidence(features, parents: dict[str, str], all_conditions: bool) -> Column:
    """The features of a row with the condition under which their values are counted.

    The condition is the parent's value, or none where the parent is null.  With
    ``all_conditions`` every value is also listed without one.
    """
    entries = []
    for f in features:
        value = F.col(f).cast("string")
        parent = F.concat(F.lit("="), F.col(parents[f]).cast("string")) if f in parents else F.lit(None).cast("string")
        entry = lambda given: F.struct(F.lit(f).alias("feature"), given.alias("given"), value.alias("value"))
        if all_conditions:
            entries += [F.when(value.isNotNull(), entry(F.lit(""))), F.when(value.isNotNull() & parent.isNotNull(), entry(parent))]
        else:
            entries.append(F.when(value.isNotNull(), entry(F.coalesce(parent, F.lit("")))))
    return F.array_compact(F.array(*entries))


def correct_days(train: DataFrame, test: DataFrame, parents: dict[str, str], features=RAIN_FEATURES,
                 label: str = RAIN) -> DataFrame:
    """One row, ``correct``: the test days on which the model with these parents was right about rain.

    Null without training days.  Without ``parents`` the model is Naive Bayes.
    """
    combos = lambda days: days.groupBy(*features, F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("days"))
    seen = combos(train.where(F.col(label).isNotNull())).select("label", "days", F.inline(_evidence(features, parents, True)))
    counts = seen.groupBy("feature", "given", "value", "label").agg(F.sum("days").alias("n"))
    totals = counts.groupBy("feature", "given", "label").agg(F.sum("n").alias("m"))
    sizes = counts.groupBy("feature").agg(F.count_distinct("value").alias("k"))
    classes = nb.class_priors(train, label).select(F.array_sort(F.collect_list(F.struct("label", "prior")))).scalar()

    asked = combos(test).select(F.struct(*features, "label").alias("day"), "days", classes.alias("classes"),
                                _evidence(features, parents, False).alias("evidence"))
    asked = asked.select("day", "days", "evidence", F.inline("classes"))
    terms = (asked.select("day", "label", F.inline("evidence")).join(sizes, "feature")
             .join(totals, ["feature", "given", "label"], "left").join(counts, ["feature", "given", "value", "label"], "left")
             .select("day", "label", F.log((F.coalesce("n", F.lit(0)) + 1) / (F.coalesce("m", F.lit(0)) + F.col("k"))).alias("term")))
    # The label's own share is one more term, so days without any evidence are scored too.
    scores = (asked.select("day", "label", "days", F.log("prior").alias("term")).unionByName(terms, allowMissingColumns=True)
              .groupBy("day", "label").agg(F.sum("term").alias("score"), F.max("days").alias("days")))
    each = (scores.groupBy("day").agg(F.array_sort(F.collect_list(F.struct("label", "score"))).alias("s"), F.max("days").alias("days"))
            .select("day", "days", F.col("s.label").alias("labels"), F.col("s.score").alias("scores"))
            .select("day", "days", "labels", nb.posterior(F.col("scores")).alias("post")))
    right = nb.leads("labels", "post", "yes") == F.coalesce(F.col("day.label") == "yes", F.lit(False))
    return each.agg(F.when(classes.isNotNull() & (F.size(classes) > 0),
                           F.coalesce(F.sum(F.when(right, F.col("days")).otherwise(0)), F.lit(0))).alias("correct"))


def rain_feature_tree(train: DataFrame, test: DataFrame, features=RAIN_FEATURES) -> DataFrame:
    """The tree of features learned from ``train``, and how often it and Naive Bayes are right on ``test``.

    Both hold labelled days with a ``date``.  One row per feature: ``feature, parent,
    information`` (null for the root), and in every row ``tested, correct_naive,
    correct_tree``.
    """
    train, test = with_month(train), with_month(test)
    # One row for each pair of features.
    information = {(r["a"], r["b"]): r["information"] for r in pair_information(train, features).collect()}
    tree = feature_tree(information, features)
    links = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(tree.get(f, (None, None))[0]).cast("string").alias("parent"),
                               F.lit(tree.get(f, (None, None))[1]).cast("double").alias("information")) for f in features])
    return (test.agg(F.count(F.lit(1)).alias("tested"))
            .withColumns({"correct_naive": correct_days(train, test, {}).scalar(),
                          "correct_tree": correct_days(train, test, {f: p for f, (p, _) in tree.items()}).scalar()})
            .select(F.inline(links), "tested", "correct_naive", "correct_tree"))

"""Text quality from a sparse ensemble of rules over text statistics.

A small forest of trees is fitted first.  Each path from a root downwards is a
rule, a conjunction of thresholds on statistics.  A lasso logistic regression
then picks few rules and weighs them, and the result is compiled into one column
expression that needs no model at scoring time.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

import numpy as np
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.llm.components import saved

SAMPLE_ROWS = 10_000
TREES = 12
DEPTH = 3
PENALTY = 0.001
CONDITION = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dEe]+)\)")


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text by name; all are 0 for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    return {
        "chars": F.char_length(text).cast("double"),
        "words": count(r"\S+"),
        "upper": count(r"\p{Lu}"),
        "digits": count(r"\p{N}"),
        "symbols": count(r"""[^\p{L}\p{N}\s.,;:'"()-]"""),
        "stops": count(r"[.,]"),
        "again": count(r"(?<!\S)(\S+)(?=\s+\1(?!\S))"),
        "lines": count(r"\n"),
    }


def rates(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and the statistics that rules test, relative to the text's length."""
    counted = docs.select(*keep, *(c.alias(f"count_{n}") for n, c in statistics(docs["text"]).items()))
    per = lambda name, whole: F.col(f"count_{name}") / F.greatest(F.col(f"count_{whole}"), F.lit(1.0))
    return counted.select(*keep, *(c.alias(n) for n, c in {
        "rate_words": F.log1p("count_words"), "rate_length": per("chars", "words"), "rate_upper": per("upper", "chars"),
        "rate_digits": per("digits", "chars"), "rate_symbols": per("symbols", "words"), "rate_stops": per("stops", "words"),
        "rate_again": per("again", "words"), "rate_lines": per("lines", "words")}.items()))


RATES = ["rate_words", "rate_length", "rate_upper", "rate_digits", "rate_symbols", "rate_stops", "rate_again", "rate_lines"]
Rule = tuple[tuple[str, str, float], ...]


@dataclass(frozen=True)
class Ensemble:
    """Rules with their weights, and the score's logit where none holds."""

    rules: list[tuple[Rule, float]]
    bias: float

    def score(self) -> Column:
        """The score as a column expression over the rates."""
        logit = reduce(add, (holds(rule) * weight for rule, weight in self.rules), F.lit(self.bias))
        return 1 / (1 + F.exp(-logit))


def holds(rule: Rule) -> Column:
    """1.0 where all conditions of a rule hold, else 0.0."""
    return reduce(and_, (F.col(name) <= limit if sign == "<=" else F.col(name) > limit
                         for name, sign, limit in rule)).cast("double")


def paths(description: str) -> list[Rule]:
    """The distinct paths from a root of a forest to any node below it."""
    found: dict[Rule, None] = {}
    path: list[tuple[int, tuple[str, str, float]]] = []
    for line in description.splitlines():
        if match := CONDITION.match(line):
            depth = len(match[1])
            path = [step for step in path if step[0] < depth]
            path.append((depth, (RATES[int(match[2])], match[3], float(match[4]))))
            found[tuple(sorted(step for _, step in path))] = None
        elif line.lstrip().startswith("Tree"):
            path = []
    return list(found)


def fit(labelled: DataFrame, rows: int = SAMPLE_ROWS) -> Ensemble:
    """Learn from ``doc_id, text, quality`` (0 or 1), from about ``rows`` rows at most.

    The rows are picked by a hash of ``doc_id``; rows without a label are left
    out.  With fewer than two labels the ensemble has no rule and scores the
    known label, or 0.5 if there is none.
    """
    known = labelled.where("quality IN (0, 1)")
    share = rows / max(1, known.count())
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(share * (1 << 20)))
    sample = saved(rates(picked.select("quality", "text"), ["quality"]).withColumn("quality", F.col("quality").cast("double")))
    count, good = sample.agg(F.count("*"), F.coalesce(F.sum("quality"), F.lit(0.0))).first()
    if good in (0, count):
        return Ensemble([], 0.0 if not count else (10.0 if good else -10.0))
    balance = F.when(F.col("quality") == 1, count / (2 * good)).otherwise(count / (2 * (count - good)))
    sample = sample.withColumn("balance", balance)
    assembled = VectorAssembler(inputCols=RATES, outputCol="features").transform(sample)
    forest = RandomForestClassifier(labelCol="quality", weightCol="balance", numTrees=TREES, maxDepth=DEPTH, seed=1,
                                    minInstancesPerNode=5).fit(assembled)
    rules = paths(forest.toDebugString)
    if not rules:
        return Ensemble([], float(np.log(good / (count - good))))
    names = [f"rule_{n}" for n in range(len(rules))]
    tested = sample.select("quality", "balance", *(holds(rule).alias(name) for rule, name in zip(rules, names)))
    model = LogisticRegression(labelCol="quality", weightCol="balance", elasticNetParam=1.0, regParam=PENALTY, maxIter=60,
                               standardization=False).fit(VectorAssembler(inputCols=names, outputCol="features").transform(tested))
    return Ensemble([(rule, float(w)) for rule, w in zip(rules, model.coefficients) if w], float(model.intercept))


def quality(docs: DataFrame, ensemble: Ensemble, keep: list[str]) -> DataFrame:
    """``keep`` and the ``score`` (0 to 1) of each row's whole ``text``."""
    return rates(docs, keep).select(*keep, ensemble.score().alias("score"))

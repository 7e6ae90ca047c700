"""Toxicity scores from a factorization machine over hashed terms.

The terms of a text are its distinct words and their first letters, which stand
for a word's inflected forms.  Besides a weight for each term the machine learns
a short vector for each, whose products weigh pairs of terms: an insult counts
for more beside the name of a group than either does alone.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.llm.components import saved

SAMPLE_ROWS = 10_000
TERMS = 2000
# Terms below this chi-square value occur with the label by chance.  The value is low
# enough for words that tell something only beside another one.
LEAST_CHI_SQUARE = 8
FACTORS = 4
PASSES = 60
STEMS = (4, 5, 6)
WORDS = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> np.ndarray:
    """Hashes of the distinct words of a text and of their first letters."""
    words = set(WORDS.findall((text or "").lower()))
    found = words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in STEMS))
    return np.fromiter((zlib.crc32(t.encode("utf-8", "replace")) for t in found), np.int64, len(found))


@dataclass(frozen=True)
class Machine:
    """Sorted term hashes with their weights and vectors; ``bias`` alone if there are none."""

    hashes: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        value = self.bias
        if len(self.hashes):
            found = terms(text)
            place = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
            place = np.unique(place[self.hashes[place] == found])
            vectors = self.vectors[place]
            value += self.weights[place].sum() + 0.5 * (vectors.sum(axis=0) ** 2 - (vectors ** 2).sum(axis=0)).sum()
        return float(1 / (1 + np.exp(-np.clip(value, -500, 500))))


def telling_terms(sample: DataFrame, positives: int, rows: int) -> list[int]:
    """The terms whose presence says most about the label, by their chi-square value."""
    seen = (sample.select("toxic", F.explode("terms").alias("term"))
            .groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("k")))
    n, k = F.col("n").cast("double"), F.col("k").cast("double")
    rate = positives / rows
    chi = (k - n * rate) ** 2 / (n * rate * (1 - rate)) * (rows / (rows - n + 1.0))
    return [row["term"] for row in seen.where(chi >= LEAST_CHI_SQUARE).orderBy(chi.desc(), "term").limit(TERMS).collect()]


def fit(labelled: DataFrame, rows: int = SAMPLE_ROWS) -> Machine:
    """Learn from ``doc_id, text, toxic`` (0 or 1), from about ``rows`` rows at most.

    The rows are picked by a hash of ``doc_id``; rows without a label are left
    out.  With fewer than two labels every score is the share of label 1.
    """
    known = labelled.where("toxic IN (0, 1)")
    share = rows / max(1, known.count())
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(share * (1 << 20)))

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"].astype(float), "terms": [terms(t) for t in batch["text"]]})

    sample = saved(picked.select("toxic", "text").mapInPandas(of, "toxic double, terms array<long>"))
    count, positives = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0.0))).first()
    none = np.zeros(0, np.int64)
    if positives in (0, count):
        return Machine(none, none, none, 0.0 if not count else (-10.0 if not positives else 10.0))
    hashes = np.array(sorted(telling_terms(sample, positives, count)), np.int64)
    if not len(hashes):
        return Machine(none, none, none, float(np.log(positives / (count - positives))))

    @F.udf(VectorUDT())
    def vector(found: list[int]):
        place = np.nonzero(np.isin(hashes, np.array(found, np.int64)))[0]
        return Vectors.sparse(len(hashes), place.tolist(), [1.0] * len(place))

    model = FMClassifier(labelCol="toxic", factorSize=FACTORS, maxIter=PASSES, stepSize=0.1, regParam=1e-4,
                         initStd=0.01, seed=1).fit(sample.select("toxic", vector("terms").alias("features")))
    return Machine(hashes, model.linear.toArray(), model.factors.toArray(), float(model.intercept))


def toxicity(machine: Machine, text: Column | str) -> Column:
    """Score from 0 to 1 of a whole text; null and empty texts have no terms."""
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([machine.score(t) for t in texts], dtype="float64")

    return of(text)

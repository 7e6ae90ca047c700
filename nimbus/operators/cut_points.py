"""Cut points of readings, learned from what they should tell apart.

A feature's values are split where wet and dry weather separate best, and each
part again, as long as a split tells more than it costs to describe it (the
minimum description length rule).  Spark counts wet and dry rows per distinct
value; the splits need only these counts, whose number is bounded by the
instruments' resolution and not by the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Entropies closer than this tie.
TIE = 1e-9


def entropy(counts: np.ndarray) -> np.ndarray:
    """Entropy in bits of the counts along the last axis."""
    share = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    return -(share * np.log2(np.where(share > 0, share, 1))).sum(axis=-1)


def best_cuts(values: np.ndarray, counts: np.ndarray) -> list[float]:
    """The cuts of one feature; ``values`` are distinct and sorted, ``counts`` has a row for each."""
    cuts, waiting = [], [(0, len(values))]
    while waiting:
        low, high = waiting.pop()
        if high - low < 2:
            continue
        left = counts[low:high].cumsum(axis=0)[:-1]
        whole = counts[low:high].sum(axis=0)
        right, rows = whole - left, whole.sum()
        left_entropy, right_entropy = entropy(left), entropy(right)
        mean = (left.sum(axis=1) * left_entropy + right.sum(axis=1) * right_entropy) / rows
        at = int(np.nonzero(mean < mean.min() + TIE)[0][0])
        classes = lambda c: int((c > 0).sum())
        price = (np.log2(rows - 1) + np.log2(3.0 ** classes(whole) - 2) - classes(whole) * entropy(whole)
                 + classes(left[at]) * left_entropy[at] + classes(right[at]) * right_entropy[at]) / rows
        if entropy(whole) - mean[at] > price:
            cuts.append((values[low + at] + values[low + at + 1]) / 2)
            waiting += [(low, low + at + 1), (low + at + 1, high)]
    return sorted(cuts)


def learned_cut_points(rows: DataFrame, features: Sequence[str], positive: str) -> DataFrame:
    """``feature, cut`` for each cut of ``features`` that tells whether ``positive`` (boolean) holds."""
    long = rows.select(positive, F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])))
    counts = long.where("value IS NOT NULL").groupBy("feature", "value").agg(
        F.count_if(positive).alias("yes"), F.count_if(~F.col(positive)).alias("no"))

    def cuts_of(counted: pd.DataFrame) -> pd.DataFrame:
        counted = counted.sort_values("value")
        cuts = best_cuts(counted["value"].to_numpy(), counted[["yes", "no"]].to_numpy(float))
        return pd.DataFrame({"feature": counted["feature"].iloc[0], "cut": pd.Series(cuts, dtype="float64")})

    return counts.groupBy("feature").applyInPandas(cuts_of, "feature string, cut double")

"""Hard negatives against a comparison of all rows."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nimbus.llm import hard_negatives as hn

DDL = "vec_id long, label int, embedding array<double>, rank string, shard int"


def plain(rows, anchors, positives=5, negatives=10, least=30, most=90):
    found = set()
    for a in anchors:
        label, vector = rows[a]
        scores = sorted((-int(np.dot(vector, v)), i) for i, (_, v) in rows.items() if i != a)
        for score, p in [s for s in scores if rows[s[1]][0] == label][:positives]:
            others = [s for s in scores if rows[s[1]][0] != label and least * -score <= 100 * -s[0] <= most * -score]
            found |= {(a, p, k + 1, i, -score, -s) for k, (s, i) in enumerate(others[:negatives])}
    return found


def made_up_rows(count, size, seed=1):
    make = np.random.default_rng(seed)
    centres = make.integers(-40, 40, (6, size))
    labels = make.integers(0, 6, count)
    vectors = centres[labels] + make.integers(-30, 30, (count, size))
    vectors[10:60] = vectors[3]  # ties
    return {i: (int(labels[i]), vectors[i].astype(float)) for i in range(count)}


def found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


@pytest.mark.parametrize("size", [1, 5, 64])
def test_hard_negatives_equal_a_comparison_of_all(spark, size):
    rows = made_up_rows(700, size)
    vectors = spark.createDataFrame([(i, l, v.tolist(), "own", 1) for i, (l, v) in rows.items()], DDL)
    got = found(hn.hard_negatives(vectors, F.col("vec_id") % 50 == 0))
    assert got == plain(rows, range(0, 700, 50)) and got


def test_odd_vectors_and_repeated_ids(spark):
    rows = made_up_rows(120, 8, 2)
    odd = [(500, 1, None), (501, 1, []), (502, 1, [math.nan] + [1.0] * 7), (503, 1, [None] + [1.0] * 7), (504, None, [1.0] * 8),
           (505, 1, [math.inf] * 8), (None, 1, [1.0] * 8), (0, 9, [900.0] * 8), (7, 9, [900.0] * 8), (600, 1, [5.0, 5.0])]
    values = [(i, l, v.tolist()) for i, (l, v) in rows.items()]
    vectors = spark.createDataFrame([(*r, "own", 1) for r in values + values[:50] + odd], DDL)
    assert found(hn.hard_negatives(vectors, F.col("vec_id") % 20 == 0, 3, 4)) == plain(rows, range(0, 120, 20), 3, 4)
    assert hn.hard_negatives(vectors.limit(0), F.lit(True)).collect() == []
    two = vectors.where("vec_id IN (1, 2)")
    assert found(hn.hard_negatives(two, F.lit(True))) == plain({i: rows[i] for i in (1, 2)}, (1, 2))


def test_summaries_bound_every_score():
    make = np.random.default_rng(3)
    rows, anchors = make.normal(size=(50, 37)), make.normal(size=(9, 37))
    shard = hn.Shard(np.arange(50), np.zeros(50, int), rows)
    exact, reach = anchors @ rows.T, []
    for low, high in hn.score_bounds(shard, anchors):
        assert (low <= exact).all() and (exact <= high).all()
        reach.append((high - low).mean())
    assert reach == sorted(reach, reverse=True) and len(reach) == len(hn.SEGMENTS)


def test_results_leave_a_task_a_few_anchors_at_a_time():
    n, wide = 3 * hn.ANCHORS_AT_ONCE, [{"positive_id": 0, "positive_score": 0.0, "least": -math.inf, "most": math.inf}]
    rows = [{"dimension": 2, "shard": 0, "asks": asks, "vec_id": i, "label": 1, "embedding": [1.0, float(i)], "ranges": wide if asks else []}
            for asks in (False, True) for i in range(n)]
    parts = list(hn.found_in_shards(2, True)([pa.RecordBatch.from_pylist(rows)]))
    assert [p.num_rows for p in parts] == [2 * hn.ANCHORS_AT_ONCE] * 3

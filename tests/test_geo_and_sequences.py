"""Radius join against brute force, and the skew-safe previous-row lookup against lag()."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from nimbus.operators.locations import nearest_places
from nimbus.operators.sequences import with_previous


def haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2)
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_place_equals_brute_force(spark):
    rnd = random.Random(7)
    places = [(i, f"p{i}", rnd.uniform(-89.9, 89.9), rnd.uniform(-180, 180)) for i in range(300)]
    # Points on both sides of the date line and near the poles, plus far-away points.
    places += [(1000, "east", 10.0, 179.9), (1001, "north", 89.99, 0.0), (1002, "twin", 10.0, 179.9)]
    points = [(j, rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for j in range(400)]
    points += [(5000, 10.0, -179.95), (5001, 89.99, 170.0), (5002, -10.0, 0.0)]
    for j, (_, _, la, lo) in enumerate(places[:100]):
        points.append((6000 + j, la + rnd.uniform(-0.3, 0.3), lo + rnd.uniform(-0.3, 0.3)))
    pl = spark.createDataFrame(places, "location_id bigint, name string, lat double, lon double")
    pt = spark.createDataFrame(points, "request_id bigint, lat double, lon double")
    got = {r["request_id"]: r["location_id"] for r in nearest_places(pt, pl, 50.0).collect()}
    for rid, la, lo in points:
        cands = [(haversine(la, lo, pla, plo), pid) for pid, _, pla, plo in places]
        cands = [c for c in cands if c[0] <= 50.0]
        want = min(cands)[1] if cands else None
        assert got[rid] == want, rid
    assert got[5000] == 1000 and got[5001] == 1001


def test_with_previous_equals_lag(spark):
    rnd = random.Random(3)
    rows = []
    for key in range(5):
        # Key 0 is hot: many readings spread over many day buckets.
        n = 3000 if key == 0 else 50
        times = sorted(rnd.sample(range(0, 40 * 86400), n))
        for t in times:
            rows.append((key, t, rnd.choice(["Rain", "Clear", None])))
    df = spark.createDataFrame(rows, "k int, dt bigint, details string")
    got = with_previous(df, ["k"], "dt", carry=("details",))
    w = Window.partitionBy("k").orderBy("dt")
    want = df.select("k", "dt", "details", F.lag("dt").over(w).alias("prev_dt"),
                     F.lag("details").over(w).alias("prev_details"))
    cols = ["k", "dt", "details", "prev_dt", "prev_details"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == sorted(
        map(tuple, want.select(*cols).collect()), key=repr)


def test_previous_row_across_midnight_with_a_null_key_part(spark):
    rows = spark.createDataFrame([(1.0, None, 86_000, "a"), (1.0, None, 87_000, "b"), (1.0, 2.0, 87_100, "c")],
                                 "lat double, lon double, dt long, details string")
    got = {r["dt"]: (r["prev_dt"], r["prev_details"])
           for r in with_previous(rows, ["lat", "lon"], carry=("details",)).collect()}
    assert got == {86_000: (None, None), 87_000: (86_000, "a"), 87_100: (None, None)}

"""Feature trees, calibrated rain and cut points against plain versions. All days are made up for the tests."""

import datetime
import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from nimbus.operators import rain, rain_tree
from nimbus.operators.cut_points import learned_cut_points

DAYS = "location_id bigint, date date, Outlook string, Temp string, Humidity string, Windy string, Rain string"
FEATURES = rain.RAIN_FEATURES


def made_up_days(count, seed):
    """Temp follows Outlook, Humidity decides with it whether it rains; some values are missing."""
    pick, rows = random.Random(seed), []
    for i in range(count):
        outlook = pick.choice(["Sunny", "Rainy", "Overcast"])
        temp = {"Sunny": "Hot", "Rainy": "Cool"}.get(outlook, "Mild") if pick.random() < 0.8 else pick.choice(["Hot", "Cool"])
        humidity = pick.choice(["High", "Normal"])
        fell = "yes" if (humidity == "High") == (outlook == "Rainy") and pick.random() < 0.9 else "no"
        values = [v if pick.random() > 0.05 else None for v in (outlook, temp, humidity, pick.choice("tf"))]
        rows.append((i, datetime.date(2025, pick.randint(1, 12), 1), *values, fell))
    return rows


def evidence_of(row):
    return dict(zip(FEATURES, (*row[2:6], str(row[1].month))))


def plain_information(rows, a, b):
    known = [(evidence_of(r)[a], evidence_of(r)[b], r[6]) for r in rows if evidence_of(r)[a] and evidence_of(r)[b]]
    n = len(known)
    xyc, xc, yc, c = (Counter(tuple(k[i] for i in at) for k in known) for at in ((0, 1, 2), (0, 2), (1, 2), (2,)))
    return sum(m / n * math.log(m * c[k[2],] / (xc[k[0], k[2]] * yc[k[1], k[2]])) for k, m in xyc.items())


def plain_correct(train, test, parents):
    correct = 0
    for row in test:
        ev, scores = evidence_of(row), {}
        for label in ("no", "yes"):
            score = sum(r[6] == label for r in train) / len(train)
            for f in FEATURES:
                if ev[f] is None:
                    continue
                parent = parents.get(f)
                same = [evidence_of(r) for r in train if r[6] == label]
                if parent and ev[parent] is not None:
                    same = [e for e in same if e[parent] == ev[parent]]
                k = len({evidence_of(r)[f] for r in train} - {None})
                score *= (sum(e[f] == ev[f] for e in same) + 1) / (sum(e[f] is not None for e in same) + k)
            scores[label] = score
        correct += (scores["yes"] > scores["no"] * (1 + 1e-9)) == (row[6] == "yes")
    return correct


def test_feature_tree_equals_a_plain_one(spark):
    train, test = made_up_days(400, 1), made_up_days(150, 2)
    rows = rain_tree.rain_feature_tree(spark.createDataFrame(train, DAYS), spark.createDataFrame(test, DAYS)).collect()
    got = {r["feature"]: r for r in rows}
    information = {pair: plain_information(train, *pair) for pair in combinations(FEATURES, 2)}
    # The best of all trees, by trying every set of four links.
    trees = [t for t in combinations(information, 4) if all(any(f in link for link in t) for f in FEATURES) and connected(t)]
    best = max(trees, key=lambda t: sum(information[link] for link in t))
    assert {frozenset((f, r["parent"])) for f, r in got.items() if r["parent"]} == set(map(frozenset, best))
    assert got["Outlook"]["parent"] is None and got["Outlook"]["information"] is None
    for f, r in got.items():
        if r["parent"]:
            assert r["information"] == pytest.approx(information.get((f, r["parent"]), information.get((r["parent"], f))))
    parents = {f: r["parent"] for f, r in got.items() if r["parent"]}
    assert {(r["tested"], r["correct_naive"], r["correct_tree"]) for r in rows} == {
        (150, plain_correct(train, test, {}), plain_correct(train, test, parents))}


def connected(links):
    reached = {links[0][0]}
    for _ in links:
        reached |= {f for link in links if reached & set(link) for f in link}
    return reached == set(FEATURES)


def test_feature_tree_without_days(spark):
    days, none = spark.createDataFrame(made_up_days(20, 3), DAYS), spark.createDataFrame([], DAYS)
    rows = rain_tree.rain_feature_tree(none, days).collect()
    assert len(rows) == 5 and {tuple(r)[3:] for r in rows} == {(20, None, None)}
    assert {tuple(r)[3:] for r in rain_tree.rain_feature_tree(days, none).collect()} == {(0, 0, 0)}


def plain_pool(points):
    """Neighbouring blocks are pooled until their shares rise."""
    blocks = []
    for score, days, wet in points:
        blocks.append([[score], days, wet])
        while len(blocks) > 1 and blocks[-2][2] / blocks[-2][1] >= blocks[-1][2] / blocks[-1][1]:
            last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + last[0], blocks[-1][1] + last[1], blocks[-1][2] + last[2]]
    return {s: wet / days for scores, days, wet in blocks for s in scores}


def test_calibration_is_the_closest_rising_function(spark):
    pick = random.Random(5)
    points = [(s / 40, pick.randint(1, 9)) for s in range(40)]
    points = [(s, days, sum(pick.random() < s ** 2 for _ in range(days))) for s, days in points]
    rows = [(s + (pick.random() * 1e-11), i < wet) for s, days, wet in points for i in range(days)]
    scores, values = rain.calibration(spark.createDataFrame(rows, "p_rain double, fell boolean"))
    for s, share in plain_pool(points).items():
        below = [v for at, v in zip(scores, values) if at < s + 1e-9]
        assert below[-1] == pytest.approx(share)
    assert values == sorted(values)


def test_calibrated_rain_of_later_days(spark, tmp_path):
    train, calibrate, test = (spark.createDataFrame(made_up_days(n, n), DAYS) for n in (300, 200, 100))
    rows = rain.calibrated_rain(train, calibrate, test, f"{tmp_path}/a").orderBy("p_rain").collect()
    calibrated = [r["p_calibrated"] for r in rows]
    assert len(rows) == 100 and calibrated == sorted(calibrated)
    none = train.limit(0)
    assert {r["p_calibrated"] for r in rain.calibrated_rain(train, none, test, f"{tmp_path}/b").collect()} == {None}
    assert {tuple(r)[2:] for r in rain.calibrated_rain(none, calibrate, test, f"{tmp_path}/c").collect()} == {(None, None)}


def plain_cuts(rows):
    """Every possible cut is tried, on sorted lists of (value, wet)."""
    def bits(part):
        shares = [n / len(part) for n in Counter(wet for _, wet in part).values()]
        return -sum(p * math.log2(p) for p in shares), len(shares)

    values, best = sorted({v for v, _ in rows}), None
    (h, c), n = bits(rows), len(rows)
    for a, b in zip(values, values[1:]):
        parts = [r for r in rows if r[0] <= a], [r for r in rows if r[0] > a]
        (h1, c1), (h2, c2) = map(bits, parts)
        mean = (len(parts[0]) * h1 + len(parts[1]) * h2) / n
        if best is None or mean < best[0] - 1e-9:
            best = mean, (a + b) / 2, parts, (math.log2(n - 1) + math.log2(3 ** c - 2) - c * h + c1 * h1 + c2 * h2) / n
    if best is None or h - best[0] <= best[3]:
        return []
    return sorted([best[1], *plain_cuts(best[2][0]), *plain_cuts(best[2][1])])


def test_cut_points_equal_an_exhaustive_search(spark):
    pick = random.Random(6)
    rows = []
    for _ in range(600):
        temp, humidity = pick.randint(-20, 60) / 2, pick.randint(20, 100)
        rows.append((temp, humidity, 5.0, (5 < temp < 18) == (pick.random() < 0.9)))
    got = learned_cut_points(spark.createDataFrame(rows, "temp double, humidity bigint, speed double, wet boolean"),
                             ("temp", "humidity", "speed"), "wet").collect()
    for place, feature in enumerate(("temp", "humidity", "speed")):
        assert sorted(r["cut"] for r in got if r["feature"] == feature) == plain_cuts([(r[place], r[3]) for r in rows])
    assert len([r for r in got if r["feature"] == "temp"]) == 2

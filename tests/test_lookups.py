"""Name suggestions and earlier readings against a comparison of all rows."""

import random

from nimbus.operators.sequences import latest_until
from nimbus.operators.suggestions import place_name_suggestions


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_a_comparison_of_all_names(spark):
    pick = random.Random(1)
    names = ["".join(pick.choices("abé", k=pick.randint(1, 9))) for _ in range(150)] + ["Zürich ", "São Paulo", "x" * 120]
    typed = ["".join(pick.choices("abé", k=pick.randint(1, 9))) for _ in range(150)]
    typed += [" zurich", "sao paulo", "ZÜRICH", "x" * 118, "x" * 117, None, "", "  ", "a", "é"]
    got = {tuple(r) for r in place_name_suggestions(
        spark.createDataFrame(list(enumerate(typed)), "request_id bigint, q string"),
        spark.createDataFrame(list(enumerate(names)), "location_id bigint, name string")).collect()}
    key = lambda s: s.strip(" ").lower()
    known = {key(n) for n in names}
    want = {(i, j, n, edits(key(q), key(n))) for i, q in enumerate(typed) if q and key(q) and key(q) not in known
            for j, n in enumerate(names) if edits(key(q), key(n)) <= 2}
    assert got == want and len(want) > 100


def test_latest_reading_until_an_event(spark):
    pick = random.Random(2)
    readings = list({(pick.choice("abc"), pick.randint(0, 500)) for _ in range(120)})
    events = [(i, pick.choice("abcd"), pick.randint(-20, 520)) for i in range(300)] + [(300, None, 5)]
    got = {tuple(r) for r in latest_until(
        spark.createDataFrame(events, "event bigint, place string, at bigint"),
        spark.createDataFrame([(p, t, f"{p}{t}") for p, t in readings], "place string, dt bigint, note string"),
        ["place"], "at", carry=("note",), bucket_seconds=50).collect()}
    want = set()
    for i, place, at in events:
        times = [t for p, t in readings if p == place and t <= at]
        want.add((i, place, at, max(times, default=None), f"{place}{max(times)}" if times else None))
    assert got == want

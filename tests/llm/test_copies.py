"""Near copies, repeated passages and fingerprints against brute force."""

import random
import re

import numpy as np
import pytest
import xxhash

from nimbus.llm import fingerprints as fp
from nimbus.llm.components import roots
from nimbus.llm.near_copies import near_copies, one_of_each
from nimbus.llm.repeats import without_repeats
from tests.llm import odd


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)] + [(7, 7), (7, 201)]
    got = {r["node"]: r["root"] for r in roots(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(200, 260)}


def plain_simhash(text, size=4):
    tokens = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(tokens[i:i + size]), 42)
              for i in range(max(1, len(tokens) - size + 1))] if tokens else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_equal_a_comparison_of_all(spark):
    pick = random.Random(5)
    docs = []
    for seed in range(40):
        text = odd.words(150, seed).split()
        for _ in range(pick.randint(1, 6)):
            text = [w if pick.random() > 0.01 else "new" for w in text]
            docs.append((len(docs), " ".join(text)))
    prints = [plain_simhash(t) for _, t in docs]
    component = list(range(len(docs)))
    for _ in docs:
        component = [min(component[j] for j in range(len(docs)) if (prints[i] ^ prints[j]).bit_count() <= 4)
                     for i in range(len(docs))]
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"])
           for r in near_copies(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {i: (prints[i], component[i]) for i in range(len(docs))}
    assert len(set(component)) < len(docs)


def test_near_copies_of_odd_rows(spark):
    docs = odd.documents(spark)
    got = [(r["doc_id"], r["fingerprint"], r["component_id"]) for r in near_copies(docs).collect()]
    assert len(got) == len(odd.rows())
    by_id = {i: c for i, _, c in got}
    assert [by_id[i] for i in (0, 1, 2, 5, 6, 11)] == [0, 0, 0, 5, 5, 5]
    assert by_id[None] is None
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r[0] for r in kept.where("doc_id IN (0, 1, 2, 5, 6, 11)").select("doc_id").collect()) == [0, 5, 5]
    assert near_copies(odd.nothing(spark)).collect() == [] == one_of_each(odd.nothing(spark)).collect()


def plain_removal(docs, window):
    first, tokens = {}, {i: (t or "").split() for i, t in docs}
    for i in sorted(tokens):
        for p in range(len(tokens[i]) - window + 1):
            first.setdefault(tuple(tokens[i][p:p + window]), i)
    out = {}
    for i, found in tokens.items():
        gone = {q for p in range(len(found) - window + 1) if first[tuple(found[p:p + window])] < i
                for q in range(p, p + window)}
        out[i] = " ".join(w for q, w in enumerate(found) if q not in gone), len(found), len(gone)
    return out


@pytest.mark.parametrize("window", [2, 7, 50])
def test_repeated_passages_equal_a_comparison_of_all(spark, window):
    pick = random.Random(window)
    parts = [odd.words(pick.randint(1, 4 * window), s).split() for s in range(20)]
    docs = []
    for i in range(80):
        text = []
        for part in pick.choices(parts, k=pick.randint(0, 4)):
            start = pick.randrange(len(part))
            text += part[start:start + pick.randint(1, 3 * window)] + ["x"] * pick.choice([0, 0, 1, 2 * window])
        docs.append((3 * i, " ".join(text)))
    got = {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"])
           for r in without_repeats(spark.createDataFrame(docs, "doc_id long, text string"), window).collect()}
    assert got == plain_removal(docs, window)


def test_repeated_passages_of_odd_rows(spark):
    docs = odd.documents(spark)
    out = without_repeats(docs)
    assert out.columns == [*docs.columns, "n_words", "n_removed"]
    rows = [r for r in out.collect()]
    assert len(rows) == len(odd.rows())
    removed = {r["doc_id"]: (r["n_words"], r["n_removed"]) for r in rows}
    assert removed[5] == (120, 0) and removed[6] == removed[11] == (120, 120) and removed[9] == (200, 120)
    assert removed[0] == removed[1] == (0, 0) and removed[None] == (60, 0) and removed[7] == (30_000, 0)
    assert {r["score"] for r in rows} == {"own"}
    assert without_repeats(odd.nothing(spark)).collect() == []


def test_fingerprints_tell_edited_texts_from_others(spark):
    docs = [(i, odd.words(200, i)) for i in range(60)]
    edited = [(1000 + i, " ".join(t.split()[:190]) + " " + odd.words(10, 500 + i)) for i, t in docs]
    prints = {r["doc_id"]: (r["high"] % 2**64) << 64 | r["low"] % 2**64 for r in fp.fingerprints(
        spark.createDataFrame(docs + edited + [(5000, docs[0][1])], "doc_id long, text string"), ["doc_id"]).collect()}
    apart = lambda a, b: (prints[a] ^ prints[b]).bit_count()
    assert prints[5000] == prints[0]
    assert np.mean([apart(i, 1000 + i) for i in range(60)]) < 25 < 40 < np.mean([apart(i, (i + 1) % 60) for i in range(60)])


@pytest.mark.parametrize("radius", [0, 3, 5, 7, 12])
def test_similar_fingerprints_equal_a_comparison_of_all(spark, radius):
    pick = random.Random(radius)
    values = [pick.getrandbits(128) for _ in range(30)]
    values += [v ^ sum(1 << b for b in pick.sample(range(128), pick.randint(0, 14))) for v in values * 3]
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    prints = spark.createDataFrame([(signed(v >> 64), signed(v % 2**64)) for v in values], "high long, low long")
    got = sorted(frozenset([(r[0], r[1]), (r[2], r[3])]) for r in fp.similar(prints, radius).collect())
    want = {frozenset([(signed(v >> 64), signed(v % 2**64)) for v in (a, b)])
            for a in values for b in values if a != b and (a ^ b).bit_count() <= radius}
    assert len(got) == len(want) and set(got) == want


def test_fingerprints_of_long_texts_with_repeated_ids(spark):
    text = " ".join(odd.words(2000, 1).replace("a", "aaaaaaaaaaaaaaaaaaaa").split())
    rows = spark.createDataFrame([(1, text)] * 10 + [(2, text)], "doc_id long, text string")
    assert len({(r["high"], r["low"]) for r in fp.fingerprints(rows, ["doc_id"]).collect()}) == 1


def plain_fingerprint(spark, text):
    """Votes word by word, with Spark's hashes of each word."""
    found = [w for w in re.split(r"[\x20\t-\r]+", text.lower()) if w]
    hashes = {r["w"]: (r["a"] % 2**64, r["b"] % 2**64) for r in spark.createDataFrame([(w,) for w in set(found)], "w string")
              .selectExpr("w", "xxhash64(w) AS a", "xxhash64(w, 1) AS b").collect()}
    weights = [min(max(len(w) - 3, 1), 15) for w in found]
    return tuple(sum(1 << bit for bit in range(64) if 2 * sum(x for w, x in zip(found, weights) if hashes[w][half] >> bit & 1) > sum(weights))
                 for half in range(2))


def test_fingerprint_bits_equal_a_plain_vote(spark):
    for text in (odd.words(700, 1), odd.words(3, 2), "É é x"):
        got = fp.fingerprints(spark.createDataFrame([(1, text)], "doc_id long, text string"), ["doc_id"]).first()
        assert (got["high"] % 2**64, got["low"] % 2**64) == plain_fingerprint(spark, text)


def test_fingerprints_of_odd_rows(spark):
    rows = fp.fingerprints(odd.documents(spark), ["doc_id"]).select("doc_id", fp.as_text("high", "low").alias("f")).collect()
    got = {r["doc_id"]: r["f"] for r in rows}
    assert len(rows) == len({r[0] for r in odd.rows()})
    assert got[0] == got[1] == got[2] == "0" * 32 != got[3]
    assert got[6] == got[11]
    assert fp.fingerprints(odd.nothing(spark), ["doc_id"]).collect() == []
    plan = fp.fingerprints(odd.documents(spark), ["doc_id"])._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan

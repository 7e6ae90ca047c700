"""The prefix trie against a plain one. All turns here are made up for the test."""

import hashlib
import random

import pytest

from nimbus.llm.conversations import prefix_trie

DDL = "conv_id long, turn int, role string, text string, depth string, high int"


def plain_trie(conversations):
    """``conversations`` maps ids to lists of (role, text)."""
    members = {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    rows = {}
    for node, ids in members.items():
        children = [n for n in members if len(n) == len(node) + 1 and n[:-1] == node]
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(m != n and m[:len(n)] == n for m in below)]
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows[min(ids), len(node)] = (
            min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves),
            sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest())
    return rows


def found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len({r[:2] for r in rows}) == len(rows)
    return {r[:2]: r[2:] for r in rows}


def made_up_conversations(seed, count):
    pick = random.Random(seed)
    return {i * 3: [(pick.choice(["user", "assistant"]), pick.choice(["hi", "hi there", "", "tell me more please"]))
                    for _ in range(pick.choice([0, 1, 2, 3, 3, 7]))] for i in range(count)}


def turns_of(spark, conversations):
    rows = [(i, t, role, text, "own", 1) for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, DDL), spark.createDataFrame([(i,) for i in conversations] * 2, "conv_id long")


@pytest.fixture(params=[7, 10_000])
def batch_rows(spark, request):
    """Small batches cut conversations in two."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(request.param))
    yield
    spark.conf.set(name, before)


def test_trie_equals_a_plain_one(spark, batch_rows):
    conversations = made_up_conversations(1, 150)
    conversations[1000] = [("user", str(i % 3)) for i in range(40)]
    conversations[1001] = conversations[1000][:25] + [("user", "else")]
    turns, ids = turns_of(spark, conversations)
    assert found(prefix_trie(turns, ids)) == plain_trie(conversations)


def test_thousands_of_equal_conversations(spark, batch_rows):
    conversations = {i: [("user", "the same words"), ("assistant", "again")] for i in range(3000)}
    turns, _ = turns_of(spark, conversations)
    got = found(prefix_trie(turns))
    all_ids = hashlib.sha256(",".join(map(str, range(3000))).encode()).hexdigest()
    assert got[0, 2] == (0, 3000, 0, 1, 2999, all_ids)
    assert got[0, 0][:5] == (None, 3000, 1, 1, 2999 * 4) and len(got) == 3


def test_odd_conversations(spark):
    rows = [(1, None, None, "first", "x", 0), (1, 0, "user", None, "x", 0), (2, 5, "", "first", "x", 0), (2, 7, "user", "", "x", 0),
            (3, 1, "user", "w " * 50_000, "x", 0), (4, 1, "a", "same", "x", 0), (4, 1, "a", "same", "x", 0), (None, 1, "a", "b", "x", 0)]
    got = found(prefix_trie(spark.createDataFrame(rows, DDL)))
    want = {1: [("", "first"), ("user", "")], 2: [("", "first"), ("user", "")], 3: [("user", "w " * 50_000)], 4: [("a", "same")] * 2}
    assert got == plain_trie(want)
    assert prefix_trie(spark.createDataFrame([], DDL)).collect() == []

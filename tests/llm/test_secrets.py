"""Secrets against plain regular expressions. All credentials here are made up for the test."""

import hashlib
import random
import re

from nimbus.llm import jobs
from nimbus.llm.secrets import MATCHES_AT_ONCE, RULES, Rule, secrets, trigram_query
from tests.llm import odd


def plain(text, rules=RULES):
    return sorted((r.kind, m.start(), m.end()) for r in rules for m in re.finditer(r.pattern, text or "", re.ASCII)
                  if len(m.group(r.group)) >= r.least)


def found(df):
    got = {}
    for r in df.collect():
        got.setdefault(r["doc_id"], []).append((r["kind"], r["start"], r["end"]))
    return {i: sorted(spans) for i, spans in got.items()}


def made_up_texts():
    pick = random.Random(3)
    parts = ["password=", "PassWord : ", 'token = "', "api_key:", "APIKEY='", "secret", "passwd=", ": ", "= ", '"', "AKIA", "AKIAAKIA",
             "ABCDEFGHIJKL12", "abcdef0123456789", "deadbeef" * 4, "short", "ghp_" + "a1B2" * 9, "xoxb-123456789012", "é漢😀", "\n",
             "-----BEGIN RSA PRIVATE KEY-----", "AIza" + "x" * 35, "sk_live_" + "9" * 24, "eyJhbGciOiJI.eyJzdWIiOiIx.c2ln", " ", "ſecret=abcdefghij"]
    return ["".join(pick.choices(parts, k=pick.randint(1, 12))) for _ in range(400)]


def test_secrets_equal_a_plain_search(spark):
    texts = made_up_texts()
    got = found(secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert got == {i: plain(t) for i, t in enumerate(texts) if plain(t)}
    assert {kind for spans in got.values() for kind, *_ in spans} == {r.kind for r in RULES}


def test_many_secrets_in_one_text(spark):
    text = "é".join(f"token={'k' * (i % 20)}" for i in range(3 * MATCHES_AT_ONCE + 5))
    assert found(secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"))) == {1: plain(text)}


def test_secrets_of_odd_rows(spark):
    docs = odd.documents(spark)
    assert secrets(docs).collect() == [] == secrets(odd.nothing(spark)).collect()
    again = docs.selectExpr("doc_id", "concat(text, ' password=abcdefgh') AS text", "score AS kind")
    assert set(found(secrets(again))) == {r[0] for r in odd.rows() if r[0] is not None and r[1] is not None}
    plan = secrets(again)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_patterns_give_trigrams_that_every_match_holds():
    pick = random.Random(4)
    patterns = [r.pattern for r in RULES] + ["a(bc|de+f)ghi", "(abc|x+defg)", "ab?cde", "(foo){2,}z", "x[yz]abc*", "(a|b)(c|d)(e|f)[gh]+"]
    texts = made_up_texts() + ["".join(pick.choices("abcdefghixyzfoo", k=12)) for _ in range(20_000)]
    for pattern in patterns:
        query = trigram_query(pattern)
        for text in texts:
            if query and re.search(pattern, text, re.ASCII):
                assert any(all(t in text.lower() for t in trigrams) for trigrams in query)
    assert trigram_query("[0-9a-f]{32,}") == trigram_query("ab") == []
    assert trigram_query("(abc|[0-9]+)") == []


def test_rules_without_trigrams_alone(spark):
    docs = spark.createDataFrame([(1, "ab 123"), (2, "x")], "doc_id long, text string")
    assert found(secrets(docs, [Rule("number", "[0-9]+")])) == {1: [("number", 3, 6)]}


def test_digests_of_documents(spark, sf001):
    texts = {r["doc_id"]: r["text"] for r in jobs.documents(spark, sf001).collect()}
    rows = jobs.secret_spans(spark, sf001).collect()
    assert len(rows) == len(texts) and any(r["n_assign"] for r in rows)
    for r in rows:
        spans = sorted(plain(texts[r["doc_id"]], RULES[:3]), key=lambda s: (s[1], jobs.COMMON_SECRETS.index(s[0])))
        text = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert r["base_sha256"] == hashlib.sha256(text.encode()).hexdigest() and text in r["spans"]
        assert [r[f"n_{kind}"] for kind in jobs.COMMON_SECRETS] == [sum(s[0] == kind for s in spans) for kind in jobs.COMMON_SECRETS]

"""Languages, toxicity, quality, licences, byte pairs, mixing and nearest vectors."""

import base64
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from nimbus.llm import byte_pairs, jobs, languages, quality, toxicity
from nimbus.llm.licences import SIMILARITY, Templates, known_notices, licences, words_of
from nimbus.llm.mixing import mix
from nimbus.llm.neighbours import nearest
from tests.llm import odd

LABELLED = "doc_id long, text string, toxic int, quality int"


def test_languages_of_held_out_texts(spark, sf001):
    docs = jobs.documents(spark, sf001).select("doc_id", "lang")
    found = jobs.document_languages(spark, sf001).where("held_out").join(docs, "doc_id")
    right, count = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert count > 200 and right > 0.97


def test_languages_of_odd_rows(spark):
    docs = odd.documents(spark)
    model = languages.fit(docs)
    got = {r["doc_id"]: r["found"] for r in docs.select("doc_id", languages.language(model, "text").alias("found")).collect()}
    assert {i for i, r in got.items() if r["lang_pred"] == "und"} == {0, 1, 2, 4}
    assert all(0 <= r["score"] <= 1 for r in got.values())
    none = languages.fit(odd.nothing(spark))
    assert {r[0] for r in docs.select(languages.language(none, "text")["lang_pred"]).collect()} == {"und"}


def made_up_labels():
    """Texts whose insults ("zork", "blug") are made up for the test, and texts of mere symbols."""
    pick, rows = random.Random(1), []
    for i in range(600):
        toxic, good = i % 4 == 0, i % 3 != 0
        text = odd.words(60, i).split()
        if toxic:
            text[pick.randrange(60)] = pick.choice(["zork", "blugen", "blugest"])
        rows.append((i, " ".join(w if good else w + "%%%" for w in text), int(toxic), int(good)))
    return rows + [(9000, None, 1, 1), (9001, "", 0, None), (9002, "a", None, 0), (None, "b", 0, 1)]


def test_toxicity_of_held_out_texts_and_odd_rows(spark):
    rows = spark.createDataFrame(made_up_labels(), LABELLED)
    machine = toxicity.fit(rows.where("doc_id < 400"))
    got = [(r["toxic"], r["score"]) for r in rows.where("doc_id BETWEEN 400 AND 599")
           .select("toxic", toxicity.toxicity(machine, "text").alias("score")).collect()]
    assert np.mean([(score >= 0.5) == bool(toxic) for toxic, score in got]) > 0.97
    scores = [r[0] for r in odd.documents(spark).select(toxicity.toxicity(machine, "text")).collect()]
    assert len(scores) == len(odd.rows()) and all(0 <= s <= 1 for s in scores)
    assert toxicity.fit(rows.limit(0)).score("a") == 0.5
    assert toxicity.fit(rows.where("toxic = 0")).score("a") < 0.01


def test_toxicity_that_only_pairs_of_words_show(spark):
    """An insult ("zork") and the names of groups are harmless alone; all are made up for the test."""
    pick, rows = random.Random(3), []
    groups = ["grp" + "".join(pick.choices("klmnop", k=5)) for _ in range(60)]
    for i in range(8000):
        insult, group = pick.random() < 0.2, pick.random() < 0.3
        rows.append((i, odd.words(30, i) + " zork" * insult + (" " + pick.choice(groups)) * group, int(insult and group)))
    machine = toxicity.fit(spark.createDataFrame(rows[:7000], "doc_id long, text string, toxic int"))
    got = [(machine.score(text) >= 0.5, bool(toxic)) for _, text, toxic in rows[7000:]]
    assert np.mean([g for g, toxic in got if toxic]) > 0.95 > 0.01 > np.mean([g for g, toxic in got if not toxic])


def test_quality_of_held_out_texts_and_odd_rows(spark):
    rows = spark.createDataFrame(made_up_labels(), LABELLED)
    ensemble = quality.fit(rows.where("doc_id < 400"))
    assert 0 < len(ensemble.rules) < 40
    got = quality.quality(rows.where("doc_id BETWEEN 400 AND 599"), ensemble, ["quality"]).collect()
    assert np.mean([(r["score"] >= 0.5) == bool(r["quality"]) for r in got]) > 0.97
    scores = [r["score"] for r in quality.quality(odd.documents(spark), ensemble, ["doc_id"]).collect()]
    assert len(scores) == len(odd.rows()) and all(0 <= s <= 1 for s in scores)
    assert quality.fit(rows.limit(0)).rules == []


def test_byte_pairs_equal_the_public_encoder_and_decode_exactly(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANKS)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    public = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [t for _, t, *_ in odd.rows()] + ["don't WE'LL 12345 ½²", "ab" * 5000, " \n\n  x\x1c y\x85z​　q  ",
                                             "日本語 한국어 👩‍👩‍👧", "<|endoftext|>", "\x00"]
    rows = (spark.createDataFrame(list(enumerate(texts)), "n int, text string")
            .select("n", byte_pairs.encode("text", path).alias("ids"))
            .select("n", "ids", byte_pairs.decode("ids", path).alias("back")).collect())
    for r in rows:
        text = texts[r["n"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == public.encode_ordinary(text)
        assert bytes(r["back"]) == text.encode()


def test_licences_in_lines_and_paragraphs(spark):
    texts = [None, "", "Some text.\nReleased under the MIT license\nmore", odd.words(20_000, 1),
             "This Source Code Form is subject to\nthe terms of the Mozilla Public License, v. 2.0.\n\nother",
             "The licence of this text is unknown.", "Licensed under the Apache License, Version 2.0."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {(r["doc_id"], r["line"], r["licence"]) for r in licences(docs).collect()}
    assert got == {(2, 2, "MIT"), (4, 1, "MPL-2.0"), (6, 1, "Apache-2.0")}
    assert licences(odd.documents(spark)).collect() == [] == licences(odd.nothing(spark)).collect()


def test_licences_within_lines_and_texts_without_breaks(spark):
    texts = ["The code in this post is released under the MIT License.",
             odd.words(3000, 1) + " licensed under CC BY 4.0. " + odd.words(3000, 2),
             "intro\nThe text is licensed under CC BY 4.0, the code is released under the\nMIT License. Thanks.",
             "Released under the MIT License. Released under the MIT License."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = sorted((r["doc_id"], r["line"], r["licence"], r["similarity"]) for r in licences(docs).collect())
    assert got == [(0, 1, "MIT", 1.0), (1, 1, "CC-BY-4.0", 1.0), (2, 2, "CC-BY-4.0", 1.0), (2, 2, "MIT", 1.0), (3, 1, "MIT", 1.0)]


def test_licences_are_told_from_their_neighbours():
    notices = known_notices()
    templates = Templates(notices, SIMILARITY)
    found = lambda text: {m.licence for m in templates.matches(words_of(text))}
    assert {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "LGPL-2.1", "AGPL-3.0", "CC-BY-ND-4.0"} <= set(notices)
    for licence, texts in notices.items():
        for text in texts:
            assert found(f"Some words before. {text} And some after it.") == {licence}, text
    assert found("Licensed under the Apache License, Version 1.0.") == found("Licensed under CC BY 5.0.") == set()


def mixture(docs, weights, **options):
    return mix(docs, [F.col("domain"), F.col("source")], weights, F.col("n"), **options)


def test_mixture_follows_the_weights_and_hands_on_what_is_missing(spark):
    rows = [(i, "web" if i % 2 else "books", f"s{i % 4}", 10) for i in range(4000)]
    rows = [r for r in rows if r[2] != "s3" or r[0] < 400]  # web/s3 has a tenth of the others' tokens
    docs = spark.createDataFrame(rows, "doc_id long, domain string, source string, n long")
    took = lambda df: {(r["domain"], r["source"]): r["n"] for r in
                       df.groupBy("domain", "source").agg(F.sum("n").alias("n")).collect()}
    got = took(mixture(docs, {"web": 3, "books": 1}, share=0.3))
    # 9,300 tokens: 6,975 for web, of which s3 has only 1,000 and s1 takes the rest.
    assert got[("web", "s3")] == 1000 and 5900 < got[("web", "s1")] <= 5975
    assert 1100 < got[("books", "s0")] <= 1163 and 1100 < got[("books", "s2")] <= 1163
    # 11,000 tokens: s3 is taken twice and leaves 9,000 of its share to s1.
    again = mixture(docs, {"web": 1, "books": 0}, epochs=2)
    assert set(took(again)) == {("web", "s1"), ("web", "s3")}
    assert Counter(r["epoch"] for r in again.collect()) == {1: 1000, 2: 100}
    assert mixture(docs, {}, share=1.0).count() == len(rows)


def test_mixture_of_values_with_slashes(spark):
    rows = [(i, *pick, 1) for i, pick in enumerate([("a/b", "c"), ("a", "b/c"), ("a\\", "/c"), ("a\\/", "c"), ("", "")] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, domain string, source string, n long")
    out = mixture(docs, {r"a\/b": 0, r"a/b\/c": 1})
    assert sorted(r["doc_id"] for r in out.collect()) == [r[0] for r in rows if r[1] != "a/b"]


def test_mixture_of_odd_rows(spark):
    docs = odd.documents(spark)
    out = mix(docs, [F.col("lang"), F.col("source")], {}, F.length("text"))
    assert out.columns == [*docs.columns, "epoch"] and out.count() == len(odd.rows()) - 2
    assert mix(odd.nothing(spark), [F.col("lang")], {}, F.length("text")).collect() == []


def test_nearest_vectors_equal_a_comparison_of_all(spark):
    make = np.random.default_rng(2)
    values = make.normal(size=(900, 16)).astype(np.float32)
    values[100:140] = values[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd_rows = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] + [1.0] * 15), (2003, [None] + [1.0] * 15), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows + odd_rows, "vec_id long, embedding array<float>")
    got = [(r["query_id"], r["rank"], r["vec_id"]) for r in
           nearest(vectors, vectors.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect()]
    exact, want = values.astype(float), []
    for q in range(0, 900, 50):
        cosines = (exact * exact[q]).sum(1) / np.sqrt((exact ** 2).sum(1) * (exact[q] ** 2).sum())
        order = [i for i in np.lexsort((np.arange(900), -cosines.round(12))) if i != q][:5]
        want += [(q, k + 1, i) for k, i in enumerate(order)]
    assert got == want
    relaxed = nearest(vectors, vectors.where("vec_id % 50 = 0"), 5, factor=1.2).select("query_id", "rank", "vec_id").collect()
    assert len({tuple(r) for r in relaxed} & set(want)) >= 0.9 * len(want)
    two = vectors.where("vec_id IN (0, 1)")
    assert [tuple(r)[:3] for r in nearest(two, two.where("vec_id = 0"), 5).collect()] == [(0, 1, 1)]
    assert nearest(vectors.limit(0), vectors).collect() == []


def test_nearest_among_scaled_copies_and_repeated_ids(spark):
    make = np.random.default_rng(4)
    one = make.normal(size=16)
    values = np.concatenate([one * make.uniform(0.1, 9, (1000, 1)), make.normal(size=(300, 16))])
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)] * 2, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest(vectors, vectors.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    lengths = np.sqrt(np.einsum("nd,nd->n", values, values))
    for q in range(0, 1300, 50):
        scores = np.einsum("qd,nd->qn", values[q:q + 1], values)[0] / (lengths[q] * lengths)
        assert got[q] == sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:5]


def test_pipeline_steps_take_odd_and_empty_tables(spark):
    for docs, least in ((odd.documents(spark), 1), (odd.nothing(spark), 0)):
        docs = docs.select("doc_id", "text", "lang", "source", "n_chars")
        for _, step in corpus_pipeline.STAGES[:-1]:
            columns, docs = docs.columns, step(spark, docs, "")
            assert docs.columns == columns
        out = corpus_pipeline.encode_texts(spark, docs, "").collect()
        assert len(out) >= least and all(r["n_tokens"] == len(r["ids"]) // 4 for r in out)


def test_pipeline_keeps_texts_of_a_corpus_without_languages(spark):
    docs = odd.documents(spark).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and kept.where("lang IS NOT NULL").count() == 0
    assert kept.count() == len(odd.rows()) - 4 and kept.where("doc_id IN (0, 1, 2, 4)").count() == 0


def test_nearest_vectors_need_no_join(spark):
    vectors = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(4)], "vec_id long, embedding array<double>")
    plan = nearest(vectors, vectors, 1)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan

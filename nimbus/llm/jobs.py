"""Corpus jobs over the tables of one folder.

Every job takes the session and the folder that holds ``documents``, ``labels``
and ``embeddings``, and works on all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm import byte_pairs, languages, quality, toxicity
from nimbus.llm.components import in_batches
from nimbus.llm.licences import licences
from nimbus.llm.mixing import mix
from nimbus.llm.near_copies import near_copies
from nimbus.llm.neighbours import nearest
from nimbus.llm.repeats import without_repeats
from nimbus.llm.secrets import RULES, secrets
from nimbus.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"

# Which kind of site a source is; sources not listed are general web pages.
DOMAINS = {"reference": ["src1", "src2", "src3", "src4"], "forum": ["src5", "src6", "src7", "src8"]}
MIXTURE = {"web": 0.5, "reference": 0.3, "forum": 0.2, "web/en": 2, "reference/en": 2, "forum/en": 2}


# The kinds of secrets that are counted and have a digest of their own; they lead the rules.
COMMON_SECRETS = [rule.kind for rule in RULES[:3]]

# Rows that a Python worker takes at a time: whole texts, and packed shards of vectors.
TEXT_ROWS = 1000
SHARD_ROWS = 16


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    in_batches(spark, TEXT_ROWS)
    return read_table(spark, tables_dir, "documents")


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: one part in ``parts`` by its id's CRC-32."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labels of four fifths of them."""
    docs, labels = documents(spark, tables_dir), read_table(spark, tables_dir, "labels")
    machine = toxicity.fit(docs.where(~held_out(5, 0)).select("doc_id", "text")
                           .join(labels.select("doc_id", "toxic"), "doc_id"))
    return with_prediction(docs.select("doc_id", held_out(5, 0).alias("held_out"),
                                       toxicity.toxicity(machine, "text").alias("score")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good every document's text is, learned from the labels of two thirds of them."""
    docs, labels = documents(spark, tables_dir), read_table(spark, tables_dir, "labels")
    ensemble = quality.fit(docs.where(~held_out(3, 1)).select("doc_id", "text")
                           .join(labels.select("doc_id", "quality"), "doc_id"))
    return with_prediction(quality.quality(docs.withColumn("held_out", held_out(3, 1)), ensemble, ["doc_id", "held_out"]))


def with_prediction(scores: DataFrame) -> DataFrame:
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = documents(spark, tables_dir)
    prototypes = languages.fit(docs.where(~held_out(4, 2)))
    return (docs.select("doc_id", held_out(4, 2).alias("held_out"),
                        languages.language(prototypes, "text").alias("found"))
            .select("doc_id", "held_out", "found.*"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents a training run takes, and how often, to reach ``MIXTURE``."""
    docs = documents(spark, tables_dir).select("doc_id", "lang", "source", "text")
    return (mix(docs.withColumns({"domain": domain(), "n_words": word_count()}).drop("text"),
                [F.col("domain"), F.col("lang"), F.col("source")], MIXTURE, F.col("n_words"), epochs=3)
            .select("doc_id", "domain", "lang", "source", "n_words", "epoch"))


def domain() -> Column:
    found = F.lit(None).cast("string")
    for name, sources in DOMAINS.items():
        found = F.when(F.col("source").isin(sources), name).otherwise(found)
    return F.coalesce(found, F.lit("web"))


def word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the decoded bytes."""
    path = vocabulary_path()
    docs = documents(spark, tables_dir)
    return (docs.select("doc_id", byte_pairs.encode("text", path).alias("ids"))
            .select("doc_id", "ids", byte_pairs.decode("ids", path).alias("decoded"))
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document earlier ones already hold, and a digest of what is left."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return (near_copies(documents(spark, tables_dir), words_per_shingle=4, distance=4)
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the documents, with the line at which each starts."""
    return licences(documents(spark, tables_dir))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of the common kinds every document holds, and where all secrets lie."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    kinds = F.array(*(F.lit(rule.kind) for rule in RULES))
    order = F.array_position(kinds, F.col("kind")).alias("order")
    found = (secrets(docs).groupBy("doc_id")
             .agg(F.array_sort(F.collect_set(F.struct("start", order, "kind", "end"))).alias("spans")))
    spans = F.coalesce("spans", F.array())
    common = F.filter(spans, lambda s: s["order"] <= len(COMMON_SECRETS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", *(F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in COMMON_SECRETS),
        F.sha2(listed(common).cast("binary"), 256).alias("base_sha256"), listed(spans).alias("spans"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    in_batches(spark, SHARD_ROWS)
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), count=5)

"""From raw documents to token ids: the steps that prepare a training corpus.

Each step takes the session, the documents left by the step before and the
folder of the tables.  ``run`` writes every step's result to the cluster's
shared folder and reads it again, so a lost executor repeats one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.config import run_dir
from nimbus.llm import byte_pairs, jobs, languages
from nimbus.llm.components import in_batches
from nimbus.llm.mixing import mix
from nimbus.llm.near_copies import one_of_each
from nimbus.llm.repeats import without_repeats
from nimbus.sources.tables import read_table

# Share of the words that the mixture keeps.
MIXED_SHARE = 0.9


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; ``lang`` becomes the language found.

    If no document has a language to learn from, only texts without a letter are
    dropped and ``lang`` stays as it is.
    """
    in_batches(spark, jobs.TEXT_ROWS)
    prototypes = languages.fit(docs)
    if not prototypes.names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = languages.language(prototypes, "text")
    return (docs.select(F.struct(*docs.columns).alias("doc"), found.alias("found"))
            .where(F.col("found.lang_pred") != languages.UNDETERMINED)
            .select(*(F.col("found.lang_pred" if c == "lang" else f"doc.{c}").alias(c) for c in docs.columns)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    in_batches(spark, jobs.TEXT_ROWS)
    return one_of_each(docs, words_per_shingle=4, distance=4)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop documents of which nothing is left."""
    in_batches(spark, jobs.TEXT_ROWS)
    left = without_repeats(docs).where("n_words > n_removed")
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document at most once, in shares that approach the target weights."""
    return mix(docs, [jobs.domain(), F.col("lang"), F.col("source")], jobs.MIXTURE, jobs.word_count(),
               share=MIXED_SHARE).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers."""
    in_batches(spark, jobs.TEXT_ROWS)
    return (docs.select("doc_id", "lang", "source", byte_pairs.encode("text", jobs.vocabulary_path()).alias("ids"))
            .withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long")))


STAGES = [
    ("languages", keep_known_languages),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mixture", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all steps to the folder's documents and return the last one's rows."""
    docs = read_table(spark, tables_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, step) in enumerate(STAGES):
        step(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

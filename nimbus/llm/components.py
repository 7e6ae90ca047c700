"""Connected components of an edge table, and what other operators share with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.config import shared_dir


def in_batches(spark: SparkSession, rows: int) -> None:
    """Hand rows to Python workers ``rows`` at a time, so that long ones fit their memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder, its lineage cut."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


# A node's links are dealt over at most this many groups, so that none with many fills a task.
PARTS = 256


def _with_least(links: DataFrame) -> DataFrame:
    """Add ``low``, the smallest root linked to each node, without gathering a node's links.

    Each part of a node's links finds its own minimum; only these meet, and the
    result goes back to the parts that exist.
    """
    parts = links.withColumn("part", F.pmod(F.xxhash64("root"), F.lit(PARTS)))
    least = parts.groupBy("node", "part").agg(F.min("root").alias("low")).groupBy("node").agg(
        F.min("low").alias("low"), F.collect_list("part").alias("parts"))
    return parts.join(least.select("node", "low", F.explode("parts").alias("part")), ["node", "part"]).drop("part")


def roots(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``edges`` has two columns of integer nodes, in either order; loops and
    repeated edges are harmless.  Returns ``node, root`` for every node that is
    not the smallest of its component.  Each pass links a node's neighbours to
    its smallest neighbour, first the larger ones and then the smaller ones;
    the passes end when the edges no longer change, after a number of passes
    that grows with the logarithm of the longest chain.  No component is ever
    gathered in one task, and neither are the links of a node.
    """
    a, b = (F.col(c) for c in edges.columns)
    links = saved(edges.where(a != b)
                  .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    before = None
    while True:
        both = links.union(links.select("root", "node"))
        larger = (_with_least(both).where("root > node")
                  .select(F.col("root").alias("node"), F.least("low", "node").alias("root"))
                  .where("node <> root").distinct())
        linked = _with_least(larger)
        low = linked.where("root = low").select("node", "root")
        smaller = linked.where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        links = saved(smaller.union(low).distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == before or now[0] == 0:
            return links
        before = now

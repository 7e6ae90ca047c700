"""Mixing document sources to target weights.

The sources form a tree, such as domain, language and source.  A token budget
is handed down from the root by the nodes' weights.  What a node can't use goes
to its siblings by their weights, and leaves their parent only when all of them
are full.  Each leaf then takes whole passes over its documents (epochs) and, in
the seeded order of the next pass, the longest prefix that fits what is left.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.config import run_dir
from nimbus.llm.components import saved

BIN_BITS = 14
LAST = (1 << 63) - 1


def landed(df: DataFrame) -> DataFrame:
    """A small table written to the shared folder, so that the planner knows its size."""
    path = f"{run_dir(df.sparkSession, 'mixing')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_out(nodes: DataFrame) -> DataFrame:
    """Divide each parent's ``budget`` among its nodes by ``weight``, up to their ``room``.

    Siblings fill up in the order of room per weight; the level that the rest
    reaches is the largest one that fits the budget.
    """
    siblings = Window.partitionBy("parent")
    order = siblings.orderBy(F.col("room") / F.col("weight"), "node")
    full = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (nodes.withColumn("level", (F.col("budget") - full) / open_weight)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("room") / F.col("weight"),
                                              F.col("level"))).over(siblings))
            .select("node", F.coalesce(F.least("room", F.col("level") * F.col("weight")), "room")
                    .alias("budget")))


def budgets(leaves: DataFrame, levels: int, total: Column) -> DataFrame:
    """``node, budget`` of each leaf; ``leaves`` has ``path, weights`` and ``room``."""
    node = lambda k: F.array_join(F.slice("path", 1, k), "/")
    given = leaves.agg(F.lit("").alias("node"), total.cast("double").alias("budget"))
    for k in range(1, levels + 1):
        nodes = (leaves.groupBy(node(k - 1).alias("parent"), node(k).alias("node"))
                 .agg(F.sum("room").alias("room"), F.first(F.col("weights")[k - 1]).alias("weight")))
        given = shared_out(nodes.join(given.withColumnRenamed("node", "parent"), "parent"))
    return given


def mix(docs: DataFrame, levels: Sequence[Column], weights: Mapping[str, float], tokens: Column,
        share: float = 1.0, epochs: int = 1, seed: int = 0) -> DataFrame:
    """Select documents so that the sources' tokens approach the target weights.

    ``levels`` are the tree's levels from the top; ``weights`` has the weight of
    a node by its path (``"web"``, ``"web/en"``), relative to its siblings; nodes
    not named have weight 1, those of weight 0 are left out.  The budget is
    ``share`` times the tokens, counted by ``tokens``, of all documents that aren't left out; no document is
    taken more than ``epochs`` times.  No leaf exceeds its budget.  In the keys of
    ``weights``, a slash or backslash inside a level's value has a backslash before it.

    ``docs`` needs ``doc_id``, which seeds the order; rows that repeat an id
    are taken together.  Null level values count as empty text.  Documents
    without a token are never taken.  Returns all columns of ``docs`` plus
    ``epoch`` (from 1), which replaces a column of that name: one row for each
    time that a document is taken.
    """
    path = F.array(*(F.regexp_replace(F.coalesce(level.cast("string"), F.lit("")), r"([/\\])", r"\\$1") for level in levels))
    packed = (docs.select(F.struct(*docs.columns).alias("doc"), path.alias("path"),
                          tokens.cast("long").alias("tokens"), docs["doc_id"].alias("id"))
              .withColumn("leaf", F.array_join("path", "/")).where("tokens > 0"))
    table = F.create_map(*(F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1])))
                         ) if weights else F.create_map().cast("map<string,double>")
    weight = lambda k: F.coalesce(F.try_element_at(table, F.array_join(F.slice("path", 1, k), "/")), F.lit(1.0))
    counted = saved(packed.select("path", "leaf", "tokens", "id"))
    leaves = (counted.groupBy("path", "leaf").agg(F.sum("tokens").alias("held"))
              .withColumn("weights", F.array(*(weight(k) for k in range(1, len(levels) + 1))))
              .withColumn("room", F.when(F.array_min("weights") > 0, F.col("held") * float(epochs)).otherwise(0.0)))
    leaves = landed(leaves)
    given = budgets(leaves.where("room > 0"), len(levels), F.lit(float(share)) * F.sum("held"))
    taken = landed(leaves.join(given.withColumnRenamed("node", "leaf"), "leaf")
                   .withColumn("passes", F.floor(F.col("budget") / F.col("held") + 1e-9))
                   .withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("passes") * F.col("held")))
                   .select("leaf", "passes", "rest"))

    # A document's place in the seeded order of a pass: 63 bits, never negative.
    place = lambda key: F.shiftrightunsigned(F.xxhash64(F.lit(seed), "passes", key), 1)
    placed = (counted.join(taken, "leaf").withColumn("place", place("id"))
              .withColumn("bin", F.shiftright("place", 63 - BIN_BITS)))
    # Tokens by bins of the seeded order find the bin in which a leaf's prefix ends.
    running = Window.partitionBy("leaf").orderBy("bin")
    last_bin = (placed.groupBy("leaf", "bin", "rest").agg(F.sum("tokens").alias("tokens"))
                .withColumn("through", F.sum("tokens").over(running)).where("through > rest")
                .groupBy("leaf").agg(F.min("bin").alias("bin"), F.min(F.col("through") - F.col("tokens")).alias("before")))
    last_bin = landed(last_bin)
    inside = Window.partitionBy("leaf").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    last = (placed.join(last_bin, ["leaf", "bin"])
            .withColumn("through", F.col("before") + F.sum("tokens").over(inside))
            .where("through <= rest").groupBy("leaf").agg(F.max("place").alias("last")))
    ends = landed(taken.join(last_bin, "leaf", "left").join(last, "leaf", "left").select(
        "leaf", "passes", F.coalesce("last", F.shiftleft("bin", 63 - BIN_BITS) - 1, F.lit(LAST)).alias("last"),
        (F.col("rest") > 0).alias("partial")))
    times = F.col("passes").cast("int") + (F.col("partial") & (place("id") <= F.col("last"))).cast("int")
    return (packed.join(ends, "leaf").withColumn("times", times).where("times > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), "times")).alias("epoch"))
            .select(*(F.col(f"doc.{c}").alias(c) for c in docs.columns if c != "epoch"), "epoch"))

"""Nearest neighbours by cosine with a vantage-point tree for each shard.

A tree splits its vectors by their distance from a vantage point, half of them
inside the median distance and half outside.  A query skips a half that, by the
triangle inequality, holds nothing nearer than what it has found.  Blocks of
queries visit the trees of all shards, and the shards' results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.llm.components import saved

SHARD_ROWS = 4096
QUERY_ROWS = 512
LEAF_ROWS = 128
# Room for rounding when a bound is compared with a distance: near 0 a distance is the
# root of a cosine's rounding error.
MARGIN = 1e-7


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` (doubles) of the vectors that have a direction."""
    values = F.col("embedding").cast("array<double>")
    fine = (F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(values, lambda x: x != 0))
    return vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(fine).select(
        F.col("vec_id").cast("long"), values.alias("embedding"))


class Tree:
    """A vantage-point tree over the rows of ``vectors``, kept in an order of its own.

    The rows from ``low`` to ``high`` of a node start with its vantage point;
    ``middle`` is where the rows outside its ``radius`` begin.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lengths = np.sqrt(np.einsum("nd,nd->n", self.vectors, self.vectors))
        self.nodes: dict[tuple[int, int], tuple[int, float]] = {}
        waiting = [(0, len(ids))]
        while waiting:
            low, high = waiting.pop()
            if high - low <= LEAF_ROWS:
                continue
            apart = distances(self.scores(self.vectors[low:low + 1], low + 1, high)[0])
            order = np.argsort(apart, kind="stable")
            half = len(order) // 2
            for rows in (self.ids, self.vectors, self.lengths):
                rows[low + 1:high] = rows[low + 1:high][order]
            middle = low + 1 + half
            self.nodes[low, high] = middle, apart[order[half - 1]]
            waiting += [(low + 1, middle), (middle, high)]

    def scores(self, queries: np.ndarray, low: int, high: int) -> np.ndarray:
        """Cosines, each summed in the same order, so equal vectors score the same."""
        lengths = np.sqrt(np.einsum("qd,qd->q", queries, queries))
        return np.einsum("qd,nd->qn", queries, self.vectors[low:high]) / (lengths[:, None] * self.lengths[low:high])

    def search(self, ids: np.ndarray, queries: np.ndarray, count: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """The scores and ids of the ``count`` nearest of each query; missing ones score -inf."""
        best = np.full((len(ids), count), -np.inf)
        best_id = np.full((len(ids), count), np.iinfo(np.int64).max)

        def offer(rows: np.ndarray, low: int, high: int) -> np.ndarray:
            scores = self.scores(queries[rows], low, high)
            near = np.where(self.ids[low:high] == ids[rows, None], -np.inf, scores)
            every = np.concatenate([best[rows], near], axis=1)
            every_id = np.concatenate([best_id[rows], np.broadcast_to(self.ids[low:high], near.shape)], axis=1)
            order = np.lexsort((every_id, -every), axis=1)[:, :count]
            best[rows] = np.take_along_axis(every, order, 1)
            best_id[rows] = np.take_along_axis(every_id, order, 1)
            return scores

        def visit(rows: np.ndarray, low: int, high: int) -> None:
            if not len(rows) or low == high:
                return
            if (low, high) not in self.nodes:
                offer(rows, low, high)
                return
            middle, radius = self.nodes[low, high]
            apart = distances(offer(rows, low, low + 1)[:, 0])
            inside = apart <= radius
            visit(rows[inside], low + 1, middle)
            visit(rows[~inside], middle, high)
            # The other half lies at least this far away.
            open_ = np.abs(apart - radius) * factor <= distances(best[rows, -1]) + MARGIN
            visit(rows[inside & open_], middle, high)
            visit(rows[~inside & open_], low + 1, middle)

        visit(np.arange(len(ids)), 0, len(self.ids))
        return best, best_id


def distances(cosines: np.ndarray) -> np.ndarray:
    """Distances on the unit sphere, for which the triangle inequality holds."""
    return np.sqrt(np.maximum(0, 2 - 2 * cosines))


def packed(vectors: DataFrame, group: str) -> DataFrame:
    """The ids and vectors of each ``group`` in one row of bytes; repeated ids count once."""
    def of(frame: pd.DataFrame) -> pd.DataFrame:
        if frame["vec_id"].duplicated().any():
            values = frame["embedding"].map(tuple)
            frame = frame.assign(values=values).sort_values(["vec_id", "values"]).drop_duplicates("vec_id")
        return pd.DataFrame({group: [frame[group].iloc[0]], "ids": [frame["vec_id"].to_numpy(np.int64).tobytes()],
                             "vectors": [np.stack(frame["embedding"]).astype(np.float64).tobytes()]})

    return vectors.groupBy(group).applyInPandas(of, f"{group} long, ids binary, vectors binary")


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 5, factor: float = 1.0) -> DataFrame:
    """The ``count`` nearest rows of ``vectors`` for each row of ``queries``.

    Both have ``vec_id`` (integer) and ``embedding`` of one dimension; a query
    never finds a row with its own id.  Halves of a tree are skipped when their
    least distance times ``factor`` exceeds the farthest neighbour found: 1 gives
    exact results, larger values are faster and may miss some.

    Vectors that are null, zero, or hold a null or non-finite component take no
    part, neither do rows without an id.  Of rows that repeat an id, that with the
    smallest vector counts.  Returns ``query_id, rank`` (from 1),
    ``vec_id`` and ``score`` (cosine in double precision), ties by ``vec_id``;
    fewer rows if there are fewer candidates.
    """
    rows, wanted = saved(usable(vectors)), saved(usable(queries))
    shards, blocks = -(-rows.count() // SHARD_ROWS), -(-wanted.count() // QUERY_ROWS)
    if not shards or not blocks:
        return rows.limit(0).selectExpr("vec_id AS query_id", "1 AS rank", "vec_id", "0D AS score")
    held = packed(rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))), "shard")
    asked = (packed(wanted.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))), "block")
             .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, at = None, None
        for frame in frames:
            for shard, asks, ids, vectors_ in zip(frame["shard"], frame["asks"], frame["ids"], frame["vectors"]):
                if not asks:
                    tree, at = Tree(*unpacked(ids, vectors_)), shard
                elif shard == at:
                    query_ids, values = unpacked(ids, vectors_)
                    scores, found = tree.search(query_ids, values, count, factor)
                    query, place = np.nonzero(scores > -np.inf)
                    yield pd.DataFrame({"query_id": query_ids[query], "vec_id": found[query, place], "score": scores[query, place]})

    # Each shard comes once, before its queries.  A join would repeat it for every block of
    # queries, or broadcast the blocks of all shards, which the planner takes for small.
    columns = lambda df, asks: df.select("shard", F.lit(asks).alias("asks"), "ids", "vectors")
    found = (columns(held, False).unionByName(columns(asked, True)).repartition("shard").sortWithinPartitions("shard", "asks")
             .mapInPandas(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")


def unpacked(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(vectors, np.float64).reshape(len(ids) // 8, -1)

"""Hard negatives for contrastive training, with bounds from segment summaries.

For an anchor and one of its positives, a hard negative is a row of another
label that scores high, but clearly lower than the positive.  Scores are inner
products.  Each vector is cut into segments whose mean and deviation are stored.
The product of two segments is that of their means, give or take that of their
deviations, so the summaries bound a score from both sides.  Rows that the
bounds of few long segments leave open are looked at in more and shorter ones,
and only those open at the end are scored exactly.  This excludes most where
neighbouring components of a vector are alike, and little where they are unrelated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.llm.components import saved

# Numbers in the vectors of one shard: 32 MB.
SHARD_NUMBERS = 1 << 22
# The bounds of all these anchors with a shard's rows are in memory together: 8 MB a matrix at 64 components.
ANCHORS_AT_ONCE = 16
# How many segments a vector is cut into, level by level.
SEGMENTS = (1, 4, 16)
FOUND = "anchor_id long, positive_id long, positive_score double, vec_id long, score double"


class Shard:
    """Rows with the summaries of their vectors, sorted by id, then by label and vector; repeated ids count once."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        if len(np.unique(ids)) < len(ids):
            order = np.lexsort((*vectors.T[::-1], labels, ids))
            ids, labels, vectors = ids[order], labels[order], vectors[order]
        _, first = np.unique(ids, return_index=True)
        self.ids, self.labels, self.vectors = ids[first], labels[first], vectors[first]
        self.levels = [summaries(self.vectors, count) for count in SEGMENTS if count < self.vectors.shape[1]]
        self.lengths = np.sqrt((self.vectors ** 2).sum(axis=1))

    def search(self, anchor: int, label: int, vector: np.ndarray, bounds: list[tuple[np.ndarray, np.ndarray]],
               ranges: list[tuple[float, float]], count: int, same: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The rows with the ``count`` highest scores in each range: its number, the rows and their scores."""
        left = np.nonzero(((self.labels == label) == same) & (self.ids != anchor))[0]
        for low, high in bounds:
            low, high = low[left], high[left]
            open_ = np.zeros(len(left), bool)
            for least, most in ranges:
                # The rows that lie in the range for certain tell which score is needed.
                sure = low[(low >= least) & (high <= most)]
                needed = np.partition(sure, len(sure) - count)[len(sure) - count] if len(sure) >= count else least
                open_ |= (high >= max(least, needed)) & (low <= most)
            left = left[open_]
        scores = np.einsum("nd,d->n", self.vectors[left], vector)
        order = np.argsort(-scores, kind="stable")
        left, scores = left[order], scores[order]
        for number, (least, most) in enumerate(ranges):
            start = np.searchsorted(-scores, -most)
            best = slice(start, min(start + count, np.searchsorted(-scores, -least, "right")))
            if best.stop > start:
                yield number, self.ids[left[best]], scores[best]


def summaries(vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each of ``count`` segments, both times the root of the segment's length."""
    starts = np.arange(count) * vectors.shape[1] // count
    sizes = np.diff([*starts, vectors.shape[1]])
    means = np.add.reduceat(vectors, starts, axis=1) / sizes
    apart = np.add.reduceat((vectors - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1)
    return means * np.sqrt(sizes), np.sqrt(apart)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, bool, dict[str, np.ndarray | list]]]:
    """The rows of each batch, cut where the shard or the kind of row changes."""
    for batch in batches:
        columns = {name: batch.column(name) for name in batch.schema.names}
        keys = np.stack([columns[n].to_numpy(zero_copy_only=False).astype(np.int64) for n in ("dimension", "shard", "asks")], axis=1)
        cuts = [0, *(np.nonzero((keys[1:] != keys[:-1]).any(axis=1))[0] + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                part = {name: column.slice(start, end - start) for name, column in columns.items()}
                yield tuple(keys[start, :2].tolist()), bool(keys[start, 2]), {
                    "ids": part["vec_id"].to_numpy(), "labels": part["label"].to_numpy(),
                    "vectors": part["embedding"].flatten().to_numpy().reshape(end - start, -1), "ranges": part["ranges"].to_pylist()}


def found_in_shards(count: int, same: bool):
    """Search each shard, whose rows come first, for the anchors that follow them."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, shard = None, [], None
        for key, asks, rows in blocks(batches):
            if key != now:
                now, held, shard = key, [], None
            if not asks:
                held.append(rows)
                continue
            if not held and shard is None:
                continue
            if shard is None:
                shard, held = Shard(*(np.concatenate([part[n] for part in held]) for n in ("ids", "labels", "vectors"))), []
            for start in range(0, len(rows["ids"]), ANCHORS_AT_ONCE):
                at = slice(start, start + ANCHORS_AT_ONCE)
                found: list[list] = [[], [], [], [], []]
                bounds = score_bounds(shard, rows["vectors"][at])
                for place, (anchor, label, vector, ranges) in enumerate(zip(*(rows[n][at] for n in ("ids", "labels", "vectors", "ranges")))):
                    limits = [(r["least"], r["most"]) for r in ranges]
                    for number, ids, scores in shard.search(anchor, label, vector, [(low[place], high[place]) for low, high in bounds],
                                                            limits, count, same):
                        for column, values in zip(found, (np.full(len(ids), anchor), np.full(len(ids), ranges[number]["positive_id"]),
                                                          np.full(len(ids), ranges[number]["positive_score"]), ids, scores)):
                            column.append(values)
                if found[0]:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in found],
                                                     names=[c.split()[0] for c in FOUND.split(", ")])

    return of


def score_bounds(shard: Shard, anchors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level the lowest and highest possible score of each row with each anchor."""
    rounding = 1e-9 * np.outer(np.sqrt((anchors ** 2).sum(axis=1)), shard.lengths)
    found = []
    for means, deviations in shard.levels:
        own_means, own_deviations = summaries(anchors, means.shape[1])
        middle, reach = own_means @ means.T, own_deviations @ deviations.T + rounding
        found.append((middle - reach, middle + reach))
    return found


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, embedding`` (doubles) of the rows that take part, with their ``dimension``."""
    values = F.col("embedding").cast("array<double>")
    fine = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0").where(fine)
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), values.alias("embedding"), F.size("embedding").alias("dimension")))


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    ``vectors`` needs ``vec_id`` and ``label`` (integers) and ``embedding``;
    ``anchors`` tells which rows are anchors.  An anchor's positives are the
    ``positives`` other rows of its label with the highest inner products.  For
    each, the ``negatives`` rows of another label with the highest scores from
    ``least`` to ``most`` per cent of the positive's score are returned; ties go to
    the smaller ``vec_id``.  A negative positive's score leaves no such range.

    Rows without an id or label and vectors that are null, empty or hold a null or
    non-finite component take no part.  Vectors of different length never meet.  Of
    rows that repeat an id (with vectors of one length), that with the smallest
    label, then vector, counts.
    Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id,
    positive_score, negative_score``.
    """
    rows = saved(usable(vectors))
    spark = rows.sparkSession
    numbers = rows.agg(F.coalesce(F.sum(F.col("dimension").cast("long")), F.lit(0))).first()[0]
    shards = max(spark.sparkContext.defaultParallelism, -(-numbers // SHARD_NUMBERS))
    ranges = "array<struct<positive_id: bigint, positive_score: double, least: double, most: double>>"
    held = rows.select("dimension", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), F.lit(False).alias("asks"),
                       "vec_id", "label", "embedding", F.array().cast(ranges).alias("ranges"))
    one_each = rows.where(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "dimension")).alias("row")).select("vec_id", "row.*")

    def search(asked: DataFrame, count: int, same: bool) -> DataFrame:
        everywhere = asked.select("dimension", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
                                  F.lit(True).alias("asks"), "vec_id", "label", "embedding", F.col("ranges").cast(ranges).alias("ranges"))
        return (held.unionByName(everywhere).repartition("dimension", "shard").sortWithinPartitions("dimension", "shard", "asks")
                .mapInArrow(found_in_shards(count, same), FOUND))

    def ranked(found: DataFrame, count: int, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    every = F.array(F.struct(F.lit(0).cast("long"), F.lit(0.0), F.lit(float("-inf")), F.lit(float("inf"))))
    nearest = ranked(search(one_each.withColumn("ranges", every), positives, True), positives, "anchor_id")
    score = F.col("score")
    wanted = nearest.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(
        F.struct("vec_id", "score", (score * least / 100).alias("least"), (score * most / 100).alias("most"))).alias("ranges"))
    found = ranked(search(one_each.join(wanted, "vec_id"), negatives, False), negatives, "anchor_id", "positive_id")
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                        score.alias("negative_score"))

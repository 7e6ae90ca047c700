"""Near copies of documents by the distance between their SimHash fingerprints.

Fingerprints within the largest distance are found with an anchor-point
covering.  A fingerprint's 64 bits are cut into three blocks of 21 or 22 bits;
two fingerprints that differ in at most five bits differ in at most one bit of
some block.  The anchors of a block are the words of the binary Golay code,
which lie within three bits of every point.  Each fingerprint goes to every
anchor within four bits (the covering radius plus the block's threshold), so
such a pair always meets at an anchor, where all 64 bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm.components import roots, saved

SEED = 42
BLOCKS = ((0, 21), (21, 21), (42, 22))  # first bit and number of bits
GOLAY_POLYNOMIAL = 0b110001110101
WIDEST_DISTANCE = 5
GROUP_ROWS = 40_000
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: str | None, words_per_shingle: int) -> int:
    """Signed 64-bit SimHash of the word shingles of ``text``, A-Z lower-cased.

    A bit is set if more than half of the shingle hashes have it.  A text with
    fewer words is one shingle; one without words has the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(words_per_shingle, len(words))
    count = len(words) - size + 1
    votes = np.zeros(64, np.int64)
    for at in range(0, count, SHINGLES_AT_ONCE):
        part = words[at:at + SHINGLES_AT_ONCE + size - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(size))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """``doc_id, fingerprint`` of every row of ``docs``."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words_per_shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", of("text").alias("fingerprint"))


@cache
def nearest_anchor() -> np.ndarray:
    """Index of the Golay code word nearest to each 23-bit point."""
    words = np.zeros(1, np.int64)
    for k in range(12):
        words = np.concatenate([words, words ^ (GOLAY_POLYNOMIAL << k)])
    bits = np.concatenate([[0], 1 << np.arange(23)])
    errors = np.unique(bits[:, None, None] ^ bits[None, :, None] ^ bits[None, None, :])
    table = np.zeros(1 << 23, np.int16)
    table[words[:, None] ^ errors[None, :]] = np.arange(len(words), dtype=np.int16)[:, None]
    return table


def at_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each fingerprint and anchor within reach of one of its blocks."""
    table = nearest_anchor()
    for batch in batches:
        values = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
        for block, (first, size) in enumerate(BLOCKS):
            part = ((values >> np.uint64(first)) & np.uint64((1 << size) - 1)).astype(np.int64)
            flips = np.concatenate([[0], 1 << np.arange(size)])
            anchors = np.sort(table[part[:, None] ^ flips[None, :]], axis=1)
            new = np.ones(anchors.shape, bool)
            new[:, 1:] = anchors[:, 1:] != anchors[:, :-1]
            row, column = np.nonzero(new)
            yield pd.DataFrame({
                "anchor": anchors[row, column].astype(np.int64) + (block << 12),
                "fingerprint": values[row].view(np.int64),
                "first_id": batch["first_id"].to_numpy()[row]})


def forest(values: np.ndarray, ids: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join all ``values`` reachable in steps of at most ``distance`` bits.

    There is one link fewer than values in each such set, however dense it is.
    """
    links: list[tuple[int, int]] = []
    while len(values) > 1:
        rows = max(1, min(len(values), 2_000_000 // len(values)))
        close = np.bitwise_count(values[:rows, None] ^ values[None, :]) <= distance
        starts = np.nonzero(close.sum(axis=1) > 1)[0]
        rest, rest_ids = values[rows:], ids[rows:]
        inside, inside_ids = values[starts], ids[starts]
        rest, rest_ids = np.concatenate([inside, rest]), np.concatenate([inside_ids, rest_ids])
        left = np.ones(len(starts), bool)
        for start in range(len(starts)):
            if not left[start]:
                continue
            root, queue = inside_ids[start], [inside[start]]
            while queue:
                near = np.bitwise_count(rest ^ queue.pop()) <= distance
                if near.any():
                    links += [(root, other) for other in rest_ids[near].tolist() if other != root]
                    queue += list(rest[near])
                    rest, rest_ids = rest[~near], rest_ids[~near]
            left = np.isin(inside_ids, rest_ids)
        values, ids = rest, rest_ids
    return links


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The groups of a partition that is sorted by ``key``, whatever its batches cut."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        cuts = np.nonzero(keys[1:] != keys[:-1])[0] + 1
        if held and len(keys) and held[-1][key].iloc[-1] != keys[0]:
            yield pd.concat(held)
            held = []
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            held.append(batch.iloc[start:end])
            if end < len(batch):
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
    if held:
        yield pd.concat(held)


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` between ids whose fingerprints differ in at most ``distance`` bits.

    ``prints`` has distinct fingerprints with a ``first_id`` each.  The links
    join every pair within the distance directly or by way of others.  Anchors
    with many fingerprints are cut into chunks, and each two chunks are
    compared in a group of their own, so a group's size is bounded.
    """
    if not 0 <= distance <= WIDEST_DISTANCE:
        raise ValueError(f"distance must lie between 0 and {WIDEST_DISTANCE}")
    placed = prints.mapInPandas(at_anchors, "anchor long, fingerprint long, first_id long")
    # At most 3 * 4096 anchors exist.
    chunks = placed.groupBy("anchor").agg(
        F.ceil(F.count("*") / GROUP_ROWS).cast("long").alias("chunks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks"))
    cells = (placed.join(F.broadcast(chunks), "anchor")
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
             .select((F.col("anchor") * (1 << 40) + F.least("own", "other") * (1 << 20)
                      + F.greatest("own", "other")).alias("cell"), "fingerprint", "first_id"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple[int, int]] = []
        for group in whole_groups(batches, "cell"):
            found += forest(group["fingerprint"].to_numpy(np.int64).view(np.uint64),
                            group["first_id"].to_numpy(), distance)
            if len(found) > 50_000:
                yield pd.DataFrame(found, columns=["a", "b"])
                found = []
        if found:
            yield pd.DataFrame(found, columns=["a", "b"])

    return (cells.repartition("cell").sortWithinPartitions("cell")
            .mapInPandas(compare, "a long, b long"))


def near_copies(docs: DataFrame, words_per_shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints link up in steps of at most ``distance`` bits.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns one row per row of ``docs``: ``doc_id, fingerprint`` (signed 64-bit)
    and ``component_id``, the smallest ``doc_id`` that can be reached.  Null
    texts count as empty and link to each other.  Rows without an id get the
    component of their fingerprint, null if no other row has it.  An empty
    table gives an empty result.
    """
    prints = saved(fingerprints(docs, words_per_shingle))
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    found = roots(links(classes.where("first_id IS NOT NULL"), distance))
    grouped = (classes.join(found, F.col("first_id") == F.col("node"), "left")
               .select("fingerprint", F.coalesce("root", "first_id").alias("component_id")))
    return (prints.join(grouped, "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def one_of_each(docs: DataFrame, words_per_shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with the smallest ``doc_id`` of each group of near copies only.

    All columns stay.  Of rows that repeat an id, all stay or none; rows
    without an id stay.
    """
    gone = (near_copies(docs, words_per_shingle, distance)
            .where("doc_id <> component_id").select("doc_id").distinct())
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)

"""The prefix trie of conversations, built from vertical bitmaps.

A node stands for the conversations that open with the same turns.  Each task
takes a run of conversations and numbers them.  Its index holds, for each turn
at each position, the bits of the conversations that have it there.  Descending
from the root, the bits of a node and those of a turn at the next position give
a child.  What the tasks find of the same node is then put together.

Nodes are known by two 64-bit hashes of their turns and positions, so that equal
openings meet wherever they are found.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.llm.components import saved

# Children of one parent look it up in this many groups.
GROUPS = 64
PART = "high long, low long, depth int, parent_high long, parent_low long, n long, first long, size long, n_ends long, ends string"
NODE = "high long, low long, depth int, parent_high long, parent_low long, n_convs long, conv_id long, size long, leaf boolean, ends_sha256 string"


def word_count() -> Column:
    return F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))


def openings(turns: DataFrame, ids: DataFrame, size: Column) -> DataFrame:
    """Every opening of every conversation, from the one without a turn.

    Returns ``conv_id, depth``, the hashes ``turn_high, turn_low`` of the last turn
    and its position, ``high, low`` of the whole opening, ``size`` of the last turn
    and whether the conversation ends there (``last``).
    """
    turns = turns.withColumns({"role": F.coalesce("role", F.lit("")), "text": F.coalesce("text", F.lit(""))})
    rows = (turns.select("conv_id", F.lit(1).alias("real"), "turn", F.xxhash64("role", "text").alias("a"),
                         F.xxhash64(F.lit(1), "role", "text").alias("b"), size.cast("long").alias("size"))
            .unionByName(ids.select("conv_id", F.lit(0).alias("real")), allowMissingColumns=True)
            .where("conv_id IS NOT NULL"))
    order = Window.partitionBy("conv_id").orderBy(F.col("real").desc(), F.col("turn").asc_nulls_first(), "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    depth = F.col("depth")
    placed = (rows.withColumns({"row": F.row_number().over(order), "depth": F.sum("real").over(so_far).cast("int"),
                                "last": F.lead("real", 1, 0).over(order) == 0})
              .withColumns({"turn_high": F.when(depth > 0, F.xxhash64("depth", "a")).otherwise(0),
                            "turn_low": F.when(depth > 0, F.xxhash64("depth", "b")).otherwise(0)})
              .withColumns({"high": F.bit_xor("turn_high").over(so_far), "low": F.bit_xor("turn_low").over(so_far)}))
    names = ["depth", "turn_high", "turn_low", "high", "low", "size", "last"]
    nothing = lambda name: {"depth": F.lit(0), "last": F.col("real") == 0}.get(name, F.lit(0).cast("long"))
    # The first row of a conversation also stands for its opening without a turn.
    both = F.array_compact(F.array(F.when(F.col("row") == 1, F.struct(*(nothing(n).alias(n) for n in names))),
                                   F.when(F.col("real") == 1, F.struct(*names))))
    return placed.select(F.col("conv_id").cast("long").alias("conv_id"), F.inline(both))


def bits(value: int) -> Iterator[int]:
    """The places of the bits that are set, from the lowest."""
    while value:
        lowest = value & -value
        yield lowest.bit_length() - 1
        value ^= lowest


def trie_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes among the conversations of each batch, which is sorted by conversation and depth.

    A conversation that the batch before began is followed on its own.
    """
    for batch in batches:
        rows = list(batch.itertuples(index=False, name=None))
        first_row, ids, index, ended = [], [], defaultdict(int), defaultdict(int)
        for place, (conv_id, depth, turn_high, turn_low, _, _, _, last) in enumerate(rows):
            if not ids or ids[-1] != conv_id:
                ids.append(conv_id)
                first_row.append(place)
            index[depth, turn_high, turn_low] |= 1 << (len(ids) - 1)
            if last:
                ended[depth] |= 1 << (len(ids) - 1)
        cut = int(bool(rows) and rows[0][1] > 0)
        waiting = [(1, 0)] if cut else []
        if len(ids) > cut:
            waiting.append(((1 << len(ids)) - 1 - cut, first_row[cut]))
        found = []
        while waiting:
            members, place = waiting.pop()
            _, depth, turn_high, turn_low, high, low, size, _ = rows[place]
            ends = members & ended[depth]
            found.append((high, low, depth, high ^ turn_high, low ^ turn_low, members.bit_count(),
                          ids[next(bits(members))], size, ends.bit_count(), ",".join(str(ids[i]) for i in bits(ends))))
            rest = members ^ ends
            while rest:
                number = next(bits(rest))
                place = first_row[number] + depth + 1 - rows[first_row[number]][1]
                if place == len(rows):  # the next batch goes on with this conversation
                    break
                child = members & index[rows[place][1:4]]
                waiting.append((child, place))
                rest &= ~child
        yield pd.DataFrame(found, columns=[c.split()[0] for c in PART.split(", ")])


def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each node from its parts, which follow each other by their conversations."""
    names = [c.split()[0] for c in NODE.split(", ")]
    key = node = digest = None
    n_convs = n_ends = 0

    def done() -> list[tuple]:
        return [] if key is None else [(*key, *node[:3], n_convs, *node[3:], n_ends == n_convs, digest.hexdigest())]

    for batch in batches:
        found = []
        for high, low, depth, parent_high, parent_low, n, first, size, ended, ends in batch.itertuples(index=False, name=None):
            if key != (high, low):
                found += done()
                key, node, digest = (high, low), (depth, parent_high, parent_low, first, size), hashlib.sha256()
                n_convs = n_ends = 0
            if ended:
                digest.update((("," if n_ends else "") + ends).encode())
            n_convs, n_ends = n_convs + n, n_ends + ended
        yield pd.DataFrame(found, columns=names)
    yield pd.DataFrame(done(), columns=names)


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, size: Column | None = None) -> DataFrame:
    """The trie of all openings that conversations share, one row for each node.

    ``turns`` needs ``conv_id`` (integer), ``turn``, ``role`` and ``text``; turns are
    ordered by ``turn``, null first, ties by a hash.  Null roles and texts count
    as empty.  ``ids`` may list further ``conv_id``, of conversations without a
    turn.  Rows without a ``conv_id`` are left out.  ``size`` measures a turn, by
    default in words.

    Returns for each node ``conv_id`` (the smallest of its conversations),
    ``depth`` (its number of turns), ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children below it, or
    itself), ``saved_tokens`` (what it and the nodes below it save if each is
    read once instead of once per conversation) and ``ends_sha256``, a digest of
    the conversations that end there.  Without conversations there is no node.
    """
    no_ids = turns.select("conv_id").limit(0)
    opened = saved(openings(turns, no_ids if ids is None else ids, word_count() if size is None else size))
    parts = (opened.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "depth").mapInPandas(trie_parts, PART))
    nodes = saved(parts.repartition("high", "low").sortWithinPartitions("high", "low", "first").mapInPandas(merged, NODE))

    # Each node counts for its first conversation; summed from that one's end, it reaches all openings above.
    own = nodes.select("conv_id", "depth", F.col("leaf").cast("long").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    below = Window.partitionBy("conv_id").orderBy(F.col("depth").desc()).rangeBetween(Window.unboundedPreceding, 0)
    reached = (opened.select("conv_id", "depth", "high", "low").unionByName(own, allowMissingColumns=True)
               .withColumns({"leaves": F.sum("leaves").over(below), "saved": F.sum("saved").over(below)})
               .where("high IS NOT NULL").select("high", "low", "leaves", "saved", F.lit(0).alias("children")))
    inner = nodes.where("depth > 0")
    children = inner.select(F.col("parent_high").alias("high"), F.col("parent_low").alias("low"),
                            F.lit(None).cast("long").alias("leaves"), F.lit(None).cast("long").alias("saved"), F.lit(1).alias("children"))
    totals = reached.unionAll(children).groupBy("high", "low").agg(
        F.sum("children").alias("n_children"), F.coalesce(F.sum("leaves"), F.lit(0)).alias("n_leaves"),
        F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_tokens"))

    group = F.pmod("low", F.lit(GROUPS)).alias("group")
    asked = inner.select("parent_high", "parent_low", group).distinct()
    parents = (nodes.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("parent"))
               .join(asked, ["parent_high", "parent_low"]))
    return (nodes.select("*", group).join(totals, ["high", "low"]).join(parents, ["parent_high", "parent_low", "group"], "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), F.when(F.col("depth") > 0, F.col("parent")).alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"))

"""Byte-level BPE encoding and decoding with a bitmap queue of merge ranks.

The pieces to encode lie one behind the other in a linked list of tokens.  A
pair of neighbours that can merge is noted in the bucket of its merge rank, and
a three-level bitmap marks the ranks whose buckets hold something, so the next
rank is found with three find-first-set steps however long the pieces are.  An
entry whose tokens have changed since is skipped when its bucket comes up.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# How a text is cut into pieces that are encoded separately.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
KEPT_PIECES = 200_000
LONGEST_KEPT = 64
PIECES_AT_ONCE = 50_000


class RankQueue:
    """Positions in buckets by rank; ranks come out in ascending order."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[int]] = {}
        self.low = [0] * (ranks // 64 + 1)
        self.middle = [0] * (ranks // 4096 + 1)
        self.top = 0

    def add(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.buckets[rank] = [position]
            self.low[rank >> 6] |= 1 << (rank & 63)
            self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
            self.top |= 1 << (rank >> 12)
        else:
            bucket.append(position)

    def pop(self) -> tuple[int, list[int]]:
        """The lowest rank and its positions from left to right."""
        m = (self.top & -self.top).bit_length() - 1
        k = m << 6 | (self.middle[m] & -self.middle[m]).bit_length() - 1
        rank = k << 6 | (self.low[k] & -self.low[k]).bit_length() - 1
        self.low[k] &= self.low[k] - 1
        if not self.low[k]:
            self.middle[m] &= self.middle[m] - 1
            if not self.middle[m]:
                self.top &= self.top - 1
        return rank, sorted(self.buckets.pop(rank))


class BytePairs:
    """Encoder and decoder for a file of ranks, one base64 token and its rank a line."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank)
                          for token, rank in (line.split() for line in lines if line.strip())}
        self.size = max(self.ranks.values()) + 1
        self.tokens = [b""] * self.size
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.pairs = np.array([self.ranks.get(bytes([a, b]), -1)
                               for a in range(256) for b in range(256)]).reshape(256, 256)
        self.split = regex.compile(SPLIT_PATTERN).findall
        # Ids of the pieces met lately: two generations, the older one dropped as a whole.
        self.kept: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merged(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of pieces that aren't tokens themselves, all in one queue."""
        data = b"".join(pieces)
        size = len(data)
        starts = np.cumsum([0, *map(len, pieces)])
        codes = np.frombuffer(data, np.uint8)
        first = self.pairs[codes[:-1], codes[1:]]
        first[starts[1:-1] - 1] = -1
        after = [*range(1, size + 1), size, -1]  # where a token ends and the next begins
        gone = size + 1
        before = np.arange(-1, size)
        before[starts] = -1  # a piece's first token has none before it
        before = before.tolist()
        token = self.single[codes].tolist()
        queue, ranks, tokens = RankQueue(self.size), self.ranks.get, self.tokens
        add = queue.add
        for position in np.nonzero(first >= 0)[0].tolist():
            add(int(first[position]), position)
        while queue.top:
            rank, positions = queue.pop()
            length = len(tokens[rank])
            for left in positions:
                right = after[left]
                end = after[right]
                if end != left + length:
                    continue  # stale: one of the two has merged with another token
                after[left], after[right], token[left] = end, gone, rank
                if (previous := before[left]) >= 0 and (r := ranks(data[previous:end])) is not None:
                    add(r, previous)
                if before[end] >= 0:
                    before[end] = left
                    if (r := ranks(data[left:after[end]])) is not None:
                        add(r, left)
        alive = np.array(after[:size]) != gone
        ids = np.array(token, np.uint32)[alive]
        ends = np.concatenate([[0], np.cumsum(alive)])[starts]
        packed = ids.astype("<u4").tobytes()
        return [packed[4 * a:4 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        waiting: list[list[str]] = []
        count = 0

        def flush() -> None:
            if len(self.kept) > KEPT_PIECES:
                self.older, self.kept = self.kept, {}
            known, older = self.kept, self.older
            long, hard = {}, {}
            for piece in set().union(*waiting).difference(known):
                if piece in older:
                    known[piece] = older[piece]
                elif (rank := self.ranks.get(data := piece.encode("utf-8", "replace"))) is not None:
                    known[piece] = rank.to_bytes(4, "little")
                else:
                    hard[piece] = data
            for piece, ids in zip(hard, self.merged(list(hard.values())) if hard else ()):
                (known if len(piece) <= LONGEST_KEPT else long)[piece] = ids
            for pieces in waiting:
                out.append(b"".join([known[p] if p in known else long[p] for p in pieces] if long
                                    else map(known.__getitem__, pieces)))
            waiting.clear()

        for text in texts:
            waiting.append(self.split(text or ""))
            count += len(waiting[-1])
            if count > PIECES_AT_ONCE:
                flush()
                count = 0
        flush()
        return out

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def vocabulary(path: str) -> BytePairs:
    """The vocabulary of a file, read once in each worker process."""
    return BytePairs(path)


def encode(text: Column | str, path: str) -> Column:
    """Token ids of a text, packed as little-endian unsigned 32-bit integers.

    ``path`` names a file of ranks that every executor can open.  Whole texts
    are encoded, without special tokens; null and empty texts give no ids.
    """
    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(vocabulary(path).encode(texts), dtype=object)

    # The planner repeats deterministic functions instead of passing on their result.
    return of.asNondeterministic()(text)


def decode(ids: Column | str, path: str) -> Column:
    """The bytes that packed token ids stand for; null gives no bytes."""
    @F.pandas_udf("binary")
    def of(packed: pd.Series) -> pd.Series:
        return pd.Series([vocabulary(path).decode(x or b"") for x in packed], dtype=object)

    return of(ids)

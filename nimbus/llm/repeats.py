"""Removal of passages that an earlier document already holds.

A window is a run of ``WINDOW`` words.  Windows are hashed level by level: the
hash of a run is combined from those of its two halves, so each level doubles
the length.  Work starts at half the window's length: of each window only its
smallest half-length hash is looked up in the whole corpus, and only windows
whose half repeats in another document are extended to the full length and
compared.  A repeated longer passage consists of repeated windows, so no
further level can add to the words to remove.

Windows of a document that share their smallest half form a stretch.  Equal
stretches of many documents are compared once, through the first document that
has them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm.components import saved

WINDOW = 50


def mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each pair of hashes, in this order."""
    h = first * np.uint64(0x9E3779B97F4A7C15) + second
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    return h


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words, put together from halves."""
    if size == 1:
        return words
    half = runs(words, size // 2)
    both = mixed(half[:len(half) - size // 2], half[size // 2:])
    return mixed(both[:len(both) - 1], words[size - 1:]) if size % 2 else both


def lowest(values: np.ndarray, size: int) -> np.ndarray:
    """The place of the first smallest value among each ``size`` in a row."""
    best, place, reach = values, np.arange(len(values)), 1
    while reach < size:
        step = min(reach, size - reach)
        later = best[step:] < best[:-step]
        place = np.where(later, place[step:], place[:-step])
        best = np.where(later, best[step:], best[:-step])
        reach += step
    return place


class Windows:
    """The windows of one text, and the stretches they form.

    ``start`` has the first window of each stretch, ``half`` the smallest
    half-length hash in it and ``stretch`` the hash of all its words.
    """

    def __init__(self, text: str | None, window: int):
        self.words = (text or "").encode("utf-8", "replace").split()
        self.window = window
        self.count = max(0, len(self.words) - window + 1)
        if not self.count:
            self.start = self.end = self.half = self.stretch = np.zeros(0, np.int64)
            return
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words))
        halves = runs(hashes, window // 2)
        self.full = runs(hashes, window)
        place = lowest(halves, len(halves) - self.count + 1)
        self.start = np.nonzero(np.concatenate([[True], place[1:] != place[:-1]]))[0]
        self.end = np.concatenate([self.start[1:], [self.count]])
        place = place[self.start]
        shape = (self.end - self.start).astype(np.uint64) << np.uint64(32) | (place - self.start).astype(np.uint64)
        self.half = halves[place].view(np.int64)
        self.stretch = mixed(mixed(self.full[self.start], self.full[self.end - 1]), shape).view(np.int64)

    def inside(self, stretches: np.ndarray) -> np.ndarray:
        """The windows of the stretches with these numbers."""
        marks = np.zeros(self.count + 1, np.int64)
        np.add.at(marks, self.start[stretches], 1)
        np.add.at(marks, self.end[stretches], -1)
        return np.nonzero(np.cumsum(marks)[:-1])[0]

    def without(self, windows: np.ndarray) -> tuple[str, int, int]:
        """The words that none of ``windows`` covers, how many there were, how many went."""
        marks = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(marks, windows, 1)
        np.add.at(marks, windows + self.window, -1)
        covered = np.cumsum(marks)[:-1] > 0
        kept = [self.words[i] for i in np.nonzero(~covered)[0].tolist()] if covered.any() else self.words
        return b" ".join(kept).decode("utf-8"), len(self.words), len(self.words) - len(kept)


def stretches(docs: DataFrame, window: int) -> DataFrame:
    """``half, stretch, doc_id`` once for each stretch of each document."""
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, halves, whole = [], [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = Windows(text, window)
                _, first = np.unique(found.stretch, return_index=True)
                ids.append(np.full(len(first), doc_id, np.int64))
                halves.append(found.half[first])
                whole.append(found.stretch[first])
            if ids:
                yield pd.DataFrame({"half": np.concatenate(halves), "stretch": np.concatenate(whole),
                                    "doc_id": np.concatenate(ids)})

    return (docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
            .mapInPandas(of, "half long, stretch long, doc_id long"))


def repeats(docs: DataFrame, window: int) -> DataFrame:
    """What each document repeats: ``doc_id, whole, windows``.

    ``whole`` lists the hashes of its stretches that an earlier document has
    too, ``windows`` those of single windows that an earlier document has in
    another stretch.
    """
    found = stretches(docs, window)
    repeated = (found.groupBy("half").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                          F.min("stretch").alias("one"), F.max("stretch").alias("two"))
                .where("low < high").select("half", (F.col("one") != F.col("two")).alias("varied")))
    found = saved(found.join(repeated, "half"))
    first = found.groupBy("half", "stretch", "varied").agg(F.min("doc_id").alias("first_id"))
    whole = (found.join(first.select("half", "stretch", "first_id"), ["half", "stretch"])
             .where("doc_id > first_id").groupBy("doc_id").agg(F.collect_list("stretch").alias("whole")))
    # Stretches that differ around a shared half: their windows are compared one by one.
    varied = (first.where("varied").groupBy(F.col("first_id").alias("doc_id"))
              .agg(F.collect_list("stretch").alias("varied")))

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text, wanted in zip(batch["doc_id"], batch["text"], batch["varied"]):
                found = Windows(text, window)
                windows = found.inside(np.nonzero(np.isin(found.stretch, wanted))[0])
                yield pd.DataFrame({"window": np.unique(found.full[windows]).view(np.int64), "doc_id": doc_id})

    windows = saved(docs.select(F.col("doc_id").cast("long"), "text").join(varied, "doc_id")
                    .mapInPandas(extend, "window long, doc_id long"))
    earliest = (windows.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                .where("low < high").select("window", "low"))
    single = (windows.join(earliest, "window").where("doc_id > low")
              .groupBy("doc_id").agg(F.collect_set("window").alias("windows")))
    return whole.join(single, "doc_id", "full")


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word covered by a window that starts in an earlier document.

    ``docs`` needs ``doc_id`` (integer) and ``text``.  Words are what ASCII
    white space separates.  Earlier means a smaller ``doc_id``; windows are
    judged on the texts as given.  Returns all columns of ``docs`` with ``text``
    reduced to the words kept, joined by one space, plus ``n_words`` and
    ``n_removed``, which replace columns of these names.  Null texts become
    empty.  Rows without an id lose nothing and take nothing from others; rows
    that repeat an id are treated alike and never repeat each other.
    """
    if window < 2:
        raise ValueError("a window has at least two words")

    @F.pandas_udf("text string, n_words long, n_removed long")
    def reduce(texts: pd.Series, whole: pd.Series, single: pd.Series) -> pd.DataFrame:
        rows = []
        for text, stretches_, windows in zip(texts, whole, single):
            found = Windows(text, window)
            gone = np.zeros(0, np.int64)
            if found.count and stretches_ is not None:
                gone = found.inside(np.nonzero(np.isin(found.stretch, stretches_))[0])
            if found.count and windows is not None:
                gone = np.union1d(gone, np.nonzero(np.isin(found.full.view(np.int64), windows))[0])
            rows.append(found.without(gone))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    # A filter on the result must not make the planner run the function a second time.
    reduce = reduce.asNondeterministic()
    packed = docs.select(F.struct(*docs.columns).alias("doc"))
    found = repeats(docs, window)
    made = {"text", "n_words", "n_removed"}
    return (packed.join(found, packed["doc.doc_id"] == found["doc_id"], "left")
            .select("doc", reduce("doc.text", "whole", "windows").alias("left"))
            .select(*(F.col(f"left.{c}" if c == "text" else f"doc.{c}").alias(c)
                      for c in docs.columns if c == "text" or c not in made),
                    "left.n_words", "left.n_removed"))

"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are
bound into one vector: the product of the letters' vectors, each permuted
(rotated) by its place.  The bound vectors of a text, bundled into a sum, are
its profile; the sum of a language's profiles is its prototype.  A text gets
the language whose prototype has the largest cosine with the text's profile.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
SEED = 7
UNDETERMINED = "und"
PER_LANGUAGE = 3000
MOST_LANGUAGES = 2000
TEXTS_AT_ONCE = 100
TRIPLES_AT_ONCE = 4096


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@cache
def letter_vector(code: int) -> np.ndarray:
    """The random vector of a letter; code 0 stands for a word's edge."""
    return np.random.default_rng([SEED, code]).choice(np.array([-1, 1], np.int8), DIMENSIONS)


def letter_triples(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of three letters and word edges, and how often each occurs."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    is_letter = letters()[codes]
    codes = np.where(is_letter, codes, 0).astype(np.int64)
    codes = codes[is_letter | np.concatenate([[False], is_letter[:-1]])]
    codes = np.concatenate([[0], codes, [0]])
    triples = (codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:]
    return np.unique(triples[codes[1:-1] != 0], return_counts=True)


def bound(triples: np.ndarray) -> np.ndarray:
    """One row for each triple: its letters' vectors, rotated by place and multiplied."""
    product = np.ones((len(triples), DIMENSIONS), np.int8)
    for place, shift in enumerate((42, 21, 0)):
        codes, index = np.unique((triples >> shift) & 0x1FFFFF, return_inverse=True)
        product *= np.stack([np.roll(letter_vector(c), 2 - place) for c in codes.tolist()])[index]
    return product


def profiles(texts: Sequence[str | None]) -> np.ndarray:
    """Bundled vector of each text, scaled to length 1; zeros if it has no letter."""
    found = [letter_triples(text or "") for text in texts]
    every, column = np.unique(np.concatenate([t for t, _ in found]), return_inverse=True)
    row = np.repeat(np.arange(len(texts)), [len(t) for t, _ in found])
    weight = np.sqrt(np.concatenate([n for _, n in found]))
    order = np.argsort(column, kind="stable")
    row, column, weight = row[order], column[order], weight[order]
    total = np.zeros((len(texts), DIMENSIONS), np.float32)
    for at in range(0, len(every), TRIPLES_AT_ONCE):
        part = every[at:at + TRIPLES_AT_ONCE]
        here = slice(*np.searchsorted(column, (at, at + len(part))))
        weights = np.zeros((len(texts), len(part)), np.float32)
        weights[row[here], column[here] - at] = weight[here]
        total += weights @ bound(part).astype(np.float32)
    lengths = np.linalg.norm(total, axis=1, keepdims=True)
    return total / np.where(lengths, lengths, 1)


def in_blocks(texts: pd.Series) -> Iterator[tuple[int, np.ndarray]]:
    """The profiles of a long series, some texts at a time, with the first one's place."""
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        yield at, profiles(texts.iloc[at:at + TEXTS_AT_ONCE].tolist())


@dataclass(frozen=True)
class Prototypes:
    """Language names in ascending order and their unit vectors, one row each."""

    names: list[str]
    vectors: np.ndarray


def fit(docs: DataFrame, per_language: int = PER_LANGUAGE) -> Prototypes:
    """Prototypes of the languages in ``docs`` (``doc_id, text, lang``).

    At most about ``per_language`` rows of each language, picked by a hash of
    ``doc_id``, are bundled.  Rows without a language or text are left out.
    More than ``MOST_LANGUAGES`` distinct values are an error: the column then
    holds something else.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = known.groupBy("lang").count().limit(MOST_LANGUAGES + 1).collect()
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} distinct languages")
    if not sizes:
        return Prototypes([], np.zeros((0, DIMENSIONS), np.float32))
    share = F.element_at(F.create_map(*(
        F.lit(x) for row in sizes for x in (row["lang"], per_language / row["count"]))), F.col("lang"))
    place = F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), F.lit(1 << 20)) / (1 << 20)

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for at, vectors in in_blocks(batch["text"]):
                for lang, vector in zip(batch["lang"].iloc[at:], vectors):
                    sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(DIMENSIONS), "value": total})

    rows = (known.where(place < share).select("lang", "text")
            .mapInPandas(bundle, "lang string, place int, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("vector"))
            .select("lang", "vector.value").orderBy("lang").collect())
    vectors = np.array([row["value"] for row in rows], np.float32).reshape(-1, DIMENSIONS)
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return Prototypes([row["lang"] for row in rows], vectors / np.where(lengths, lengths, 1))


def language(prototypes: Prototypes, text: Column | str) -> Column:
    """Struct ``lang_pred, score`` of a text: the likeliest language and its cosine.

    Texts that are null or have no letter are ``und`` with score 0, as is every
    text if there are no prototypes.  Ties go to the first name.
    """
    @F.pandas_udf("lang_pred string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        if prototypes.names:
            for at, vectors in in_blocks(texts):
                cosines = vectors @ prototypes.vectors.T
                known = np.nonzero(vectors.any(axis=1))[0]
                names[at + known] = np.array(prototypes.names, object)[cosines.argmax(axis=1)[known]]
                scores[at + known] = cosines.max(axis=1)[known].clip(0, 1)
        return pd.DataFrame({"lang_pred": names, "score": scores})

    # A filter on the result must not make the planner run the function a second time.
    return of.asNondeterministic()(text)

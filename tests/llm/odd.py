"""Small made-up documents with the odd rows that every operator has to take."""

import random

DDL = "doc_id long, text string, lang string, source string, n_chars long, score string, node int, anchor int, leaf string"
SYLLABLES = ["ba", "ro", "mi", "ten", "sul", "ka", "ver", "no", "pli", "dor"]


def words(count: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(count))


def rows() -> list[tuple]:
    """Null and empty values, a very long text, one very long word, copies and a repeated id."""
    texts = [None, "", " \t\n", "a", "!!! 123", words(120, 1), words(120, 1), words(30_000, 2), "x" * 60_000,
             words(80, 3) + " " + words(120, 1), "é漢😀 ñ", words(120, 1)]
    found = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else "src1", None, "own", 1, 2, "own")
             for i, t in enumerate(texts)]
    return [*found, found[5], (None, words(60, 4), "en", "src1", 1, "own", 1, 2, "own")]


def documents(spark):
    return spark.createDataFrame(rows(), DDL)


def nothing(spark):
    return spark.createDataFrame([], DDL)

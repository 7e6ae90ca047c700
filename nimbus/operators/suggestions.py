"""Known place names for names typed with errors.

Two texts that differ by at most ``EDITS`` single characters share a piece: cut
one into ``EDITS + 1`` pieces, and the edits leave at least one of them whole.  It
stands in the other text at most ``EDITS`` places to the left or right.  Names are
indexed by their length and pieces, so a typed name meets only names that share a
piece with it, and the exact distance is computed for these alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.operators.locations import name_key

EDITS = 2


def piece_bounds(length: Column, number: int) -> tuple[Column, Column]:
    """Start (from 1) and length of a name's piece."""
    start = F.floor(length * number / (EDITS + 1)).cast("int")
    end = F.floor(length * (number + 1) / (EDITS + 1)).cast("int")
    return start + 1, end - start


def indexed_names(names: DataFrame) -> DataFrame:
    """``name_length, number, piece, known`` of each distinct ``known`` name."""
    length = F.char_length("known")

    def entry(number: int) -> Column:
        start, size = piece_bounds(length, number)
        return F.struct(F.lit(number).alias("number"), F.substring("known", start, size).alias("piece"))

    return names.select(length.alias("name_length"), "known", F.inline(F.array(*[entry(n) for n in range(EDITS + 1)])))


def looked_up(typed: DataFrame) -> DataFrame:
    """Every piece at which a name close to ``typed`` could be listed."""
    lengths = F.sequence(F.greatest(F.char_length("typed") - EDITS, F.lit(1)), F.char_length("typed") + EDITS)
    by_length = typed.select("typed", F.explode(lengths).alias("name_length"))

    def entry(number: int, shift: int) -> Column:
        start, size = piece_bounds(F.col("name_length"), number)
        at = start + shift
        inside = (at >= 1) & (at + size - 1 <= F.char_length("typed"))
        return F.when(inside, F.struct(F.lit(number).alias("number"), F.substring("typed", at, size).alias("piece")))

    entries = [entry(n, shift) for n in range(EDITS + 1) for shift in range(-EDITS, EDITS + 1)]
    return by_length.select("typed", "name_length", F.inline(F.array_distinct(F.array_compact(F.array(*entries)))))


def place_name_suggestions(requests: DataFrame, places: DataFrame) -> DataFrame:
    """Every place whose name is within ``EDITS`` edits of a typed name that matches no place.

    Case and surrounding spaces don't count; accents do.  Returns ``request_id,
    location_id, name`` and ``edits``; a request without a place in reach has no row.
    """
    names = places.select("location_id", "name", name_key(F.col("name")).alias("known"))
    asked = requests.select("request_id", name_key(F.col("q")).alias("typed")).where("typed <> ''")
    unknown = asked.join(names, asked["typed"] == names["known"], "left_anti")
    pairs = (looked_up(unknown.select("typed").distinct())
             .join(indexed_names(names.select("known").distinct()), ["name_length", "number", "piece"])
             .select("typed", "known").distinct()
             .withColumn("edits", F.levenshtein("typed", "known", EDITS)).where(F.col("edits") >= 0))
    return unknown.join(pairs, "typed").join(names, "known").select("request_id", "location_id", "name", "edits")

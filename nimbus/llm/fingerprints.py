"""SimHash fingerprints of 128 bits and the search for similar ones, in SQL functions.

Every word votes with its hash: for a bit that is set, against it otherwise,
and with a weight that grows with the word's length, as short words say little
about a text.  The votes of 16 bits at a time are summed in four lanes of one
integer, so a text needs 32 sums instead of 128.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 128
HEAVIEST = 15
# The votes of this many words fit a lane of 16 bits eight times over, as ids may repeat.
WORDS_AT_ONCE = 256
LANES = 0x0001_0001_0001_0001
WIDE_LANES = 0x0000_FFFF_0000_FFFF


def fingerprints(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys`` of each text with its fingerprint: ``high, low``, 64 bits each.

    ``texts`` has a ``text`` and ``keys`` that tell its rows apart; rows with
    equal keys count as one text.  Equal texts have equal fingerprints.  Null
    texts and texts without a word have no votes and get 0, 0.
    """
    keys = list(keys)
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    weight = F.least(F.greatest(F.char_length("word") - 3, F.lit(1)), F.lit(HEAVIEST)).cast("long")
    each = (texts.select(*keys, F.posexplode_outer(words).alias("at", "word"))
            .select(*keys, F.floor(F.col("at") / WORDS_AT_ONCE).alias("part"), F.when(F.col("word").isNull(), 0).otherwise(weight).alias("weight"),
                    F.xxhash64("word").alias("h0"), F.xxhash64("word", F.lit(1)).alias("h1")))
    votes = each.groupBy(*keys, "part").agg(
        F.sum("weight").alias("all"),
        *(F.sum(F.shiftrightunsigned(f"h{half}", bit).bitwiseAND(F.lit(LANES)) * F.col("weight"))
          .alias(f"v{half}_{bit}") for half in range(2) for bit in range(16)))
    totals = votes.groupBy(*keys).agg(
        F.sum("all").alias("all"),
        *(F.sum(F.shiftrightunsigned(f"v{half}_{bit}", up).bitwiseAND(F.lit(WIDE_LANES))).alias(f"t{half}_{bit + up}")
          for half in range(2) for bit in range(16) for up in (0, 16)))

    def half_print(half: int) -> Column:
        bits = F.lit(0).cast("long")
        for bit in range(32):
            for up in (0, 32):
                votes_for = F.shiftrightunsigned(f"t{half}_{bit}", up).bitwiseAND(F.lit(0xFFFF_FFFF))
                bits = bits.bitwiseOR(F.shiftleft((votes_for * 2 > F.col("all")).cast("long"), bit + up))
        return bits

    return totals.select(*keys, half_print(0).alias("high"), half_print(1).alias("low"))


def as_text(high: Column | str, low: Column | str) -> Column:
    """The fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def distance(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return F.bit_count(high.bitwiseXOR(other_high)) + F.bit_count(low.bitwiseXOR(other_low))


def similar(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Every pair of different fingerprints that differ in at most ``radius`` bits.

    ``prints`` has ``high`` and ``low``; repeated fingerprints count once, so
    copies of a text add no pairs.  The bits are cut into more blocks than
    ``radius``, and each of as many tables leads with another block.  A pair
    agrees in a whole block, so it meets in that block's table; it is reported
    from the first such table only.  A larger ``radius`` needs shorter blocks, on
    which more fingerprints meet by chance.  Returns ``high, low, other_high, other_low,
    distance`` with the smaller fingerprint first.
    """
    if not 0 <= radius < BITS // 2:
        raise ValueError(f"radius must lie between 0 and {BITS // 2 - 1}")
    in_half = max(2, radius // 2 + 1)
    starts = [place * 64 // in_half for place in range(in_half + 1)]
    blocks = 2 * in_half

    def block(number: int, high: str = "high", low: str = "low") -> Column:
        half, place = divmod(number, in_half)
        width = starts[place + 1] - starts[place]
        return F.shiftrightunsigned(low if half else high, starts[place]).bitwiseAND(F.lit((1 << width) - 1))

    tables = (prints.select("high", "low").where("high IS NOT NULL AND low IS NOT NULL").distinct()
              .select("high", "low", F.posexplode(F.array(*(block(n) for n in range(blocks)))).alias("number", "block")))
    other = tables.select(F.col("high").alias("other_high"), F.col("low").alias("other_low"), "number", "block")
    first = F.lit(blocks - 1)
    for number in reversed(range(blocks - 1)):
        first = F.when(block(number) == block(number, "other_high", "other_low"), number).otherwise(first)
    apart = distance(F.col("high"), F.col("low"), F.col("other_high"), F.col("other_low"))
    return (tables.join(other, ["number", "block"])
            .where(F.struct("high", "low") < F.struct(F.col("other_high").alias("high"), F.col("other_low").alias("low")))
            .where((apart <= radius) & (first == F.col("number")))
            .select("high", "low", "other_high", "other_low", apart.alias("distance")))

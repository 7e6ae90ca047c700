"""Lookups of earlier rows per key that stay balanced under key skew.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to
one task; a place that supplies a third of the feed would then be a third of
the job in one task.  Here rows are windowed per (key, time bucket), which
bounds a window partition by the bucket's length (readings are unique per
second after de-duplication), and the first row of each bucket takes its
predecessor from a per-bucket summary, which is tiny next to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def with_previous(rows: DataFrame, keys: list, order: str = "dt", carry: tuple = (),
                  bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add ``prev_<order>`` and ``prev_<c>`` for each carried column.

    ``rows`` must be unique per (keys, order).  The previous row is the one
    with the next lower ``order`` value within the same keys; the first row
    of a key gets nulls.
    """
    b = rows.withColumn("_bucket", F.floor(F.col(order) / bucket_seconds))
    w = Window.partitionBy(*keys, "_bucket").orderBy(order)
    own = F.struct(F.col(order), *[F.col(c) for c in carry])

    summary = b.groupBy(*keys, "_bucket").agg(F.max_by(own, F.col(order)).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    links = summary.select(*[F.col(k).alias(f"_link_{k}") for k in keys],
                           F.col("_bucket").alias("_link_bucket"), F.lag("_last").over(wb).alias("_before"))

    # Key parts may be null, and nulls belong together.
    same = F.col("_bucket") == F.col("_link_bucket")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_link_{k}"))
    joined = b.withColumn("_inside", F.lag(own).over(w)).join(links, same, "left")
    before = F.coalesce("_inside", "_before")
    return joined.select(*rows.columns, before[order].alias(f"prev_{order}"),
                         *[before[c].alias(f"prev_{c}") for c in carry])


def latest_until(events: DataFrame, rows: DataFrame, keys: list, at: str, order: str = "dt", carry: tuple = (),
                 bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add to each event the newest of its key's rows whose ``order`` is not above ``at``.

    Both values are whole seconds; ``rows`` must be unique per (keys, order).  Adds
    ``order`` and the carried columns, null where no such row exists or a key is
    null.  Each distinct (keys, at) is looked up once, so neither a place with many
    rows nor one with many events can fill a window partition.
    """
    own = F.struct(order, *carry)
    asked = events.select(*keys, F.col(at).alias("_at")).distinct().withColumn("_asks", F.lit(True))
    both = (rows.select(*keys, F.col(order).alias("_at"), F.lit(False).alias("_asks"), own.alias("_row"))
            .unionByName(asked, allowMissingColumns=True)
            .withColumn("_bucket", F.floor(F.col("_at") / bucket_seconds)))
    inside = Window.partitionBy(*keys, "_bucket").orderBy("_at", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    links = (both.groupBy(*keys, "_bucket").agg(F.max_by("_row", F.when(~F.col("_asks"), F.col("_at"))).alias("_last"))
             .select(*keys, "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_before")))
    found = (both.withColumn("_inside", F.last("_row", ignorenulls=True).over(inside)).where("_asks")
             .join(links, [*keys, "_bucket"], "left")
             .select(*keys, F.col("_at").alias(at), F.coalesce("_inside", "_before").alias("_found")))
    return events.join(found, [*keys, at], "left").select(
        *[events[c] for c in events.columns], *[F.col("_found")[c].alias(c) for c in (order, *carry)])

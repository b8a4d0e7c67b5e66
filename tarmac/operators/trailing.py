"""Sums over a stretch of time before each of many moments, without sending a hot key to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def trailing_sums(events: DataFrame, spans: DataFrame, bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Per ``id`` of ``spans`` (id, key, begins, ends), the sums of what ``events`` (key, at, values...) hold in its spans.

    An event belongs to a span of the same key if ``begins <= at < ends``, all three being whole microseconds. An id may
    have several spans; their sums are added. A NULL key has no events, so its spans hold 0.

    A span's sum is the running total at its end less that at its beginning. Running totals are taken within buckets of
    time and linked through one row per key and bucket, so that a key with very many events is split.
    """
    values = [c for c in events.columns if c not in ("key", "at")]
    borders = F.array(F.struct(F.col("ends").alias("at"), F.lit(1).alias("sign")),
                      F.struct(F.col("begins").alias("at"), F.lit(-1).alias("sign")))
    rows = (events.where("key is not null").unionByName(spans.select("id", "key", F.inline(borders)), allowMissingColumns=True)
            .withColumn("bucket", F.floor(F.col("at") / bucket_micros)))
    earlier = Window.partitionBy("key", "bucket").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    within = rows.withColumns({c: F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in values}).where("sign is not null")

    buckets = rows.where("key is not null").groupBy("key", "bucket").agg(*[F.sum(c).alias(c) for c in values])
    before = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select("key", "bucket", *[F.sum(c).over(before).alias(f"carried_{c}") for c in values])
    totals = within.join(carried, ["key", "bucket"], "left")
    return totals.groupBy("id").agg(
        *[F.sum(F.col("sign") * (F.col(c) + F.coalesce(f"carried_{c}", F.lit(0)))).alias(c) for c in values])

"""As-of join: attach the version of a dimension valid at each row's time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.broadcast import BROADCAST_MAX_ROWS


def asof_join(left: DataFrame, versions: DataFrame, left_key: str, right_key: str,
              left_time: str, right_time: str, columns: list[str],
              max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """For each left row, the version of its key with the latest time not after its own.

    ``versions`` holds one row per (key, time). Missing key, time or version
    give NULL columns. When the versions are few (checked), each key's history
    is broadcast as a sorted array and searched per row, with no shuffle of
    the left side. Otherwise both sides are unioned, sorted by key and time,
    and the last version seen is carried forward.
    """
    n = versions.limit(max_broadcast_rows + 1).count()
    if n <= max_broadcast_rows:
        hist = (versions.groupBy(F.col(right_key).alias("_k"))
                .agg(F.array_sort(F.collect_list(F.struct(F.col(right_time).alias("t"),
                                                           *[F.col(c) for c in columns]))).alias("_h")))
        joined = left.join(F.broadcast(hist), left[left_key] == hist["_k"], "left")
        valid = F.filter(F.col("_h"), lambda v: v["t"] <= F.col(left_time))
        pick = F.when(F.size(valid) > 0, F.element_at(valid, -1))
        out = joined.withColumn("_v", F.when(F.col(left_time).isNotNull(), pick))
        return out.select(*left.columns, *[F.col("_v")[c].alias(c) for c in columns])

    return _asof_by_sorting(left, versions, left_key, right_key, left_time, right_time, columns)


def _asof_by_sorting(left: DataFrame, versions: DataFrame, left_key: str, right_key: str, left_time: str,
                     right_time: str, columns: list[str]) -> DataFrame:
    """As-of join for large version tables: union, then carry the last version forward.

    Each key's timeline is cut into days, so a key holding many rows is
    spread over many tasks: the last version is carried within each (key,
    day), and into later days through a table of one row per (key, day).
    """
    ver_type = versions.select(F.struct(*[F.col(c) for c in columns])).schema[0].dataType
    lcols = list(left.columns)
    rest_type = left.select(F.struct(*[F.col(c) for c in lcols])).schema[0].dataType
    rides = left.select(F.col(left_key).alias("_k"), F.col(left_time).alias("_t"), F.lit(1).alias("_side"),
                        F.struct(*[F.col(c) for c in lcols]).alias("_rest"), F.lit(None).cast(ver_type).alias("_ver"))
    vers = versions.select(F.col(right_key).alias("_k"), F.col(right_time).alias("_t"), F.lit(0).alias("_side"),
                           F.lit(None).cast(rest_type).alias("_rest"),
                           F.struct(*[F.col(c) for c in columns]).alias("_ver"))
    timed = rides.where(F.col("_t").isNotNull() & F.col("_k").isNotNull()).unionByName(vers)
    timed = timed.withColumn("_bucket", F.date_trunc("day", "_t"))
    w = (Window.partitionBy("_k", "_bucket").orderBy("_t", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    timed = timed.withColumn("_cur", F.last("_ver", ignorenulls=True).over(w))
    per_bucket = timed.groupBy("_k", "_bucket").agg(
        F.max_by(F.col("_ver"), F.when(F.col("_side") == 0, F.col("_t"))).alias("_bucket_last"))
    wb = Window.partitionBy("_k").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_before", F.last("_bucket_last", ignorenulls=True).over(wb))
    matched = (timed.where(F.col("_side") == 1)
               .join(per_bucket.select("_k", "_bucket", "_before"), ["_k", "_bucket"], "left")
               .select("_rest", F.coalesce("_cur", "_before").alias("_v")))
    untimed = (left.where(F.col(left_time).isNull() | F.col(left_key).isNull())
               .select(F.struct(*[F.col(c) for c in lcols]).alias("_rest"), F.lit(None).cast(ver_type).alias("_v")))
    both = matched.unionByName(untimed)
    return both.select(*[F.col(f"_rest.{c}").alias(c) for c in lcols], *[F.col(f"_v.{c}").alias(c) for c in columns])

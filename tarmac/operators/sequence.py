"""Neighbours in a per-key sequence, without sending a hot key to one task.

A window ``PARTITION BY key ORDER BY ts`` moves every row of a key into one
task; when one key holds a large share of the rows (a shared account, a busy
city) that task holds that share. These operators cut each key's sequence
into time buckets, find neighbours inside each (key, bucket) and link the
buckets through a small table of one row per (key, bucket), whose windows
see at most one row per bucket. The answer is exact; only the work is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucketed(df: DataFrame, ts: str, bucket: Column | None) -> DataFrame:
    return df.withColumn("_bucket", bucket if bucket is not None else F.date_trunc("day", F.col(ts)))


def with_previous(df: DataFrame, key: str, ts: str, value: str, out: str,
                  bucket: Column | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key by ``ts`` (NULL for the first).

    ``ts`` must be non-NULL and unique within a key.
    """
    b = _bucketed(df, ts, bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(ts)
    b = b.withColumn(out, F.lag(value).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    last = b.groupBy(key, "_bucket").agg(F.max_by(F.col(value), F.col(ts)).alias("_last"))
    last = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")))
    j = b.join(last.select(key, "_bucket", "_carry"), [key, "_bucket"], "left")
    return j.withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(out))).drop(
        "_bucket", "_first", "_carry")


def with_next(df: DataFrame, key: str, ts: str, value: str, out: str, bucket: Column | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same key by ``ts`` (NULL for the last)."""
    b = _bucketed(df, ts, bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(F.col(ts).desc())
    b = b.withColumn(out, F.lag(value).over(w)).withColumn("_last_in", F.row_number().over(w) == 1)
    first = b.groupBy(key, "_bucket").agg(F.min_by(F.col(value), F.col(ts)).alias("_head"))
    first = first.withColumn("_carry", F.lead("_head").over(Window.partitionBy(key).orderBy("_bucket")))
    j = b.join(first.select(key, "_bucket", "_carry"), [key, "_bucket"], "left")
    return j.withColumn(out, F.when(F.col("_last_in"), F.col("_carry")).otherwise(F.col(out))).drop(
        "_bucket", "_last_in", "_carry")

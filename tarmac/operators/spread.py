"""Spread a narrow input over the cluster before per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` over at least ``min_partitions`` partitions (default: the cluster's parallelism).

    A file written as one row group is read by one task, and so is all the
    per-row work after it (JSON parsing, checks). When the input already has
    enough partitions, as a large table read from many files does, nothing
    changes; otherwise the rows are dealt round-robin once.
    """
    if df.isStreaming:
        return df.repartition(min_partitions) if min_partitions else df
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= want else df.repartition(want)

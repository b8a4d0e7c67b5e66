"""Top k rows per group, robust to a group holding a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", salt_col: str | None = None, salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows per group by ``order`` (a total order), ranked 1..k.

    A hot group is first cut into ``salt_buckets`` slices by a hash of
    ``salt_col``; each slice keeps its own top k, and the final ranking runs on
    at most ``k * salt_buckets`` rows per group.
    """
    if salt_col is not None:
        salted = df.withColumn("_slice", F.pmod(F.xxhash64(salt_col), F.lit(salt_buckets)))
        w_slice = Window.partitionBy(*group, "_slice").orderBy(*order)
        df = (salted.withColumn("_r", F.row_number().over(w_slice))
              .where(F.col("_r") <= k).drop("_r", "_slice"))
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)

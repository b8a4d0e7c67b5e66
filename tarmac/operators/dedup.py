"""One row per key: first by an ordering, or latest by a sequence.

The pick is a ``min``/``max`` over a struct that orders rows: the ordering
columns, then every other column as a tie-break. Since the struct holds every
column, the picked row is read back from it directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.order import sort_key


def _pick(df: DataFrame, keys: list[str], order_by: list[str | Column], nulls_last: bool, agg) -> DataFrame:
    # a column named in the ordering is read back from there; keys are equal in all rows compared
    ordered = [c for c in order_by if not (isinstance(c, str) and c in keys)]
    named = [c for c in ordered if isinstance(c, str)]
    ordered += [c for c in df.columns if c not in keys and c not in named]
    picked = df.groupBy(*keys).agg(agg(F.struct(*sort_key(ordered, nulls_last))).alias("_pick"))
    values = {c: F.col(f"_pick._v{i}").alias(c) for i, c in enumerate(ordered) if isinstance(c, str)}
    return picked.select(*[F.col(c) if c in keys else values[c] for c in df.columns])


def first_per_key(df: DataFrame, keys: list[str], order_by: list[str | Column],
                  nulls_last: bool = True) -> DataFrame:
    """Keep, for every key, the row that sorts first by ``order_by``.

    Keys compare as Spark groups them: NULL is a value of its own. Rows that
    tie on the whole ordering are ordered by the remaining columns, in column
    order, so the pick is deterministic. Column order is kept.
    """
    return _pick(df, keys, order_by, nulls_last, F.min)


def first_per_rare_key(df: DataFrame, key: str, order_by: list[str | Column]) -> DataFrame:
    """What ``first_per_key`` gives for one key that hardly any rows share, as an id.

    Comparing rows means sorting them by key, on disk when they are many. Here only rows whose key comes again, or is
    NULL, are compared; all others pass as they are. ``df`` is read three times at most, so it should be stored.
    """
    shared = df.groupBy(key).count().where("count > 1").select(key).hint("shuffle_hash")
    keyed = df.where(F.col(key).isNotNull())
    compared = keyed.join(shared, key, "left_semi").unionByName(df.where(F.col(key).isNull()))
    return keyed.join(shared, key, "left_anti").unionByName(first_per_key(compared, [key], order_by)).select(*df.columns)


def last_per_key(df: DataFrame, keys: list[str], order_by: list[str | Column]) -> DataFrame:
    """Keep, for every key, the row that sorts last by ``order_by`` (NULLs smallest)."""
    return _pick(df, keys, order_by, False, F.max)


def null_safe_anti_join(df: DataFrame, seen: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose key (NULL equal to NULL) is not in ``seen``."""
    right = seen.select(*[F.col(k).alias(f"_seen_{k}") for k in keys])
    cond = [df[k].eqNullSafe(right[f"_seen_{k}"]) for k in keys]
    return df.join(right, cond, "left_anti")

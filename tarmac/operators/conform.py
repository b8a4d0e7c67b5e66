"""Projection to some columns, and unions of sources with the same columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def flatten(df: DataFrame, column: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lift a struct column's fields to the top level, dropping everything else but the columns ``keep``."""
    return df.select(f"{column}.*", *keep)


def union_sources(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def entity_view(df: DataFrame, columns: list[str], name: str | None = None) -> DataFrame:
    """A column subset of a wide table, not stored; with ``name`` also a temporary view for SQL users.

    Selecting before any aggregation keeps the later plan (and a stream's
    state) to the entity's own columns.
    """
    view = df.select(*columns)
    if name:
        view.createOrReplaceTempView(name)
    return view

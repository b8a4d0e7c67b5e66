"""Lookup joins: enrich rides with attributes of small lookup tables.

Every join is a LEFT equi-join from the rides to a lookup; a NULL or unknown
key keeps the ride with NULL attributes, and a key held by several lookup rows
repeats the ride once per row. The left side may be a stream or a batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.broadcast import bounded_broadcast


@dataclass(frozen=True)
class Lookup:
    """One lookup: its table, join keys (ride column, lookup column) and output columns.

    ``columns`` maps each output name to its lookup column, in output order.
    ``where`` is an optional SQL predicate, applied after all joins.
    """

    table: str
    on: tuple[tuple[str, str], ...]
    columns: tuple[tuple[str, str], ...]
    where: str | None = None


def enrich(rides: DataFrame, lookup: DataFrame, spec: Lookup) -> DataFrame:
    """LEFT JOIN ``rides`` to ``lookup`` on the spec's keys, adding its columns.

    Spark broadcasts the lookup if the columns taken from it have at most
    ``spark.sql.autoBroadcastJoinThreshold`` bytes by its statistics, and
    shuffles both sides otherwise. No job is needed to find out.
    """
    keys = [(left, right, f"_lk{i}") for i, (left, right) in enumerate(spec.on)]
    right = lookup.select(
        *[F.col(r).alias(alias) for _, r, alias in keys],
        *[F.col(src).alias(out) for out, src in spec.columns],
    )
    cond = [rides[left] == right[alias] for left, _, alias in keys]
    joined = rides.join(right, cond, "left")
    return joined.drop(*[alias for _, _, alias in keys])


def denormalize(base: DataFrame, specs: list[Lookup], tables: dict[str, DataFrame],
                where: list[str | None] | None = None) -> DataFrame:
    """Fold ``enrich`` over ``specs`` in order, then AND the non-empty predicates.

    A row stays only where the conjunction is true (NULL drops it). Filtering
    after the joins keeps a predicate on a lookup column from turning a left
    join into an inner one.
    """
    out = base
    for spec in specs:
        out = enrich(out, tables[spec.table], spec)
    predicates = [p for p in (where if where is not None else [s.where for s in specs]) if p and p.strip()]
    for p in predicates:
        out = out.where(F.expr(p))
    return out


def encode(df: DataFrame, lookup: DataFrame, label: str, label_col: str, id_col: str,
           out: str, null_safe: bool = False) -> DataFrame:
    """Map a label column back to its lookup id; several ids give the smallest.

    With ``null_safe`` a NULL label matches the lookup row whose label is NULL.
    A label no lookup row carries gives NULL.
    """
    ids = lookup.groupBy(F.col(label_col).alias("_label")).agg(F.min(id_col).alias(out))
    ids = bounded_broadcast(ids)
    cond = df[label].eqNullSafe(ids["_label"]) if null_safe else df[label] == ids["_label"]
    return df.join(ids, cond, "left").drop("_label")

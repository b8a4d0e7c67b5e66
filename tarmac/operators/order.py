"""Orderings expressed as structs, so that min and max aggregates pick rows.

Picking "the first row per key" with ``min(struct(...))`` keeps the work in a
hash-partitioned aggregate with map-side partial aggregation, so a hot key is
reduced on every map task before the shuffle instead of landing whole in one
task, as a ``row_number`` window would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sort_key(columns: list[str | Column], nulls_last: bool = True) -> list[Column]:
    """Struct fields that order ascending by ``columns``.

    With ``nulls_last`` each value is preceded by its NULL flag, so that the
    struct's natural order (NULL smallest) puts NULL values after the others.
    """
    fields: list[Column] = []
    for i, c in enumerate(columns):
        col = F.col(c) if isinstance(c, str) else c
        if nulls_last:
            fields.append(col.isNull().alias(f"_n{i}"))
        fields.append(col.alias(f"_v{i}"))
    return fields

"""Fare arithmetic, rounded to cents the way the producer rounds.

The producer rounds each double to the nearest cent of its exact binary value,
ties to even. Spark's ``bround`` rounds the shortest decimal form of a double
instead. The two agree unless that form lies exactly on a half cent (such as
2.675), where the exact binary value sits just above or below the tie, or on
it. For those rows the side is decided exactly with a split product
(Veltkamp), in plain double arithmetic, so the whole computation stays inside
generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The producer's fixed rate card: base fare, per mile, per minute.
DEFAULT_BASE = 2.50
DEFAULT_PER_MILE = 1.75
DEFAULT_PER_MINUTE = 0.35

_SPLIT = 134217729.0  # 2**27 + 1


def round_cents(x: Column) -> Column:
    """Round a double to cents: nearest to its exact value, ties to even."""
    a = F.abs(x)
    thousandths = a.try_cast("decimal(38,3)")
    exact18 = a.try_cast("decimal(38,18)")
    # the shortest decimal form is exactly d.dd5
    on_tie = (exact18 == thousandths) & ((thousandths * 1000) % 10 == 5)
    tie = (thousandths * 1000).cast("double")
    gamma = a * _SPLIT
    hi = gamma - (gamma - a)
    lo = a - hi
    # sign of (exact value - tie) in thousandths, computed without rounding error
    side = (hi * 1000.0 - tie) + lo * 1000.0
    down = (thousandths - F.lit(0.005).cast("decimal(4,3)")).cast("decimal(38,2)")
    up = (thousandths + F.lit(0.005).cast("decimal(4,3)")).cast("decimal(38,2)")
    down_even = ((down * 100) % 2) == 0
    tied = (
        F.when(side > 0, up)
        .when(side < 0, down)
        .when(down_even, down)
        .otherwise(up)
        .cast("double")
    )
    magnitude = F.when(on_tie, tied).otherwise(F.bround(a, 2))
    return F.when(x < 0, -magnitude).otherwise(magnitude)


FARE_COLUMNS = ("distance_fare", "time_fare", "subtotal", "total_fare")


def _lit(v: Column | float) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def with_fares(df: DataFrame, distance_miles: Column, duration_minutes: Column, surge: Column, tip: Column,
               base: Column | float = DEFAULT_BASE, per_mile: Column | float = DEFAULT_PER_MILE,
               per_minute: Column | float = DEFAULT_PER_MINUTE, prefix: str = "fare_") -> DataFrame:
    """Add distance fare, time fare, surged subtotal and total (the tip is not surged).

    The columns are ``prefix`` + distance_fare, time_fare, subtotal and
    total_fare. Rates may be constants or columns (a vehicle type's own
    rates). Any NULL input makes the outputs depending on it NULL. Each
    rounded step is its own column, so every rounding reads a plain column.
    """
    names = {n: f"{prefix}{n}" for n in FARE_COLUMNS}
    raw = f"{prefix}_raw"
    steps = [
        ("distance_fare", lambda: distance_miles * _lit(per_mile)),
        ("time_fare", lambda: duration_minutes.cast("double") * _lit(per_minute)),
        ("subtotal", lambda: (F.col(names["distance_fare"]) + F.col(names["time_fare"]) + _lit(base)) * surge),
        ("total_fare", lambda: F.col(names["subtotal"]) + tip),
    ]
    out = df
    for name, expr in steps:
        out = out.withColumn(raw, expr()).withColumn(names[name], round_cents(F.col(raw)))
    return out.drop(raw)

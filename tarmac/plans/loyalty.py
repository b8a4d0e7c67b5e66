"""Which passengers will be back."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans import inputs
from tarmac.session import checkpointed

DAY = 86_400
WEEK = 7 * DAY


def passenger_return_chance(spark: SparkSession, data_dir: str, start: str = "2026-04-01 00:00:00") -> DataFrame:
    """The chance that each passenger books in the week from ``start`` (UTC), to win back those about to leave."""
    return return_chances(inputs.rides_table(spark, data_dir), start)


def _habits(ago: Column) -> Column:
    """How often, how lately and for how long a passenger has booked, from the seconds between bookings and a moment."""
    past = ago > 0
    counts = [F.log1p(F.count_if(past & (ago <= weeks * WEEK)).cast("double")) for weeks in (1, 2, 4, 12)]
    last, first = (F.log1p(edge(F.when(past, ago)) / DAY) for edge in (F.min, F.max))
    return F.array(*counts, last, first)


def return_chances(rides: DataFrame, start: str) -> DataFrame:
    """One row per passenger with a booking before ``start``: the ``chance`` of another within a week, and whether it came.

    A logistic regression learns from the week before ``start`` how earlier bookings tell who returns. Only bookings
    before ``start`` matter to it. If everybody returned in that week, or nobody, all chances are alike.
    """
    begin = F.unix_micros(F.lit(start).cast("timestamp"))
    ago = (begin - F.unix_micros("booking_timestamp")) / 1e6
    passengers = checkpointed(
        rides.where("ride_id is not null and passenger_id is not null and booking_timestamp is not null")
        .groupBy("passenger_id").agg(
            F.max(ago).alias("first"), _habits(ago).alias("now"), _habits(ago - WEEK).alias("week_before"),
            F.max(F.when((ago > 0) & (ago <= WEEK), 1.0).otherwise(0.0)).alias("label"),
            F.max((ago <= 0) & (ago > -WEEK)).alias("returned"))
        .where("first > 0"))
    known = passengers.where(F.col("first") > WEEK).select(array_to_vector("week_before").alias("features"), "label")
    n, came = known.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if 0 < came < n:
        model = LogisticRegression(regParam=1e-3).fit(known)
        rated = model.transform(passengers.withColumn("features", array_to_vector("now")))
        chance = vector_to_array("probability")[1]
    else:
        rated, chance = passengers, F.lit((came + 1) / (n + 2))
    return rated.select("passenger_id", chance.alias("chance"), "returned")

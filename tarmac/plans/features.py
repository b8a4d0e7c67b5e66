"""What was known when a ride was booked, as input for models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.time import add_minutes, local_text_to_instant
from tarmac.operators.trailing import MICROS_PER_HOUR, trailing_sums
from tarmac.plans import inputs
from tarmac.plans.analytics import CANCELLED

MONTH = 30 * 24 * MICROS_PER_HOUR


def ride_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recent history of each ride's passenger, driver and city, as known when it was booked."""
    return history_before_booking(inputs.rides_table(spark, data_dir))


def _named(kind: str, column: str) -> Column:
    """The key of a passenger, city or driver: no two kinds share one, and NULL stays NULL."""
    return F.concat(F.lit(f"{kind} "), F.col(column).cast("string"))


def history_before_booking(rides: DataFrame) -> DataFrame:
    """One row per ride with a booking time t, counting other rides whose outcome was known before t.

    Bookings of the passenger (30 days) and of the pickup city (1 hour) count from when they were made; a driver's rides,
    cancellations and ratings (30 days) count from when the ride ended. Spans include their start and exclude t, so
    nothing that happens from t on can change the row. ``rides`` has one row per ride_id.
    """
    booked, ended = F.unix_micros("booking_timestamp"), F.unix_micros("dropoff_at")
    dropoff_at = add_minutes(local_text_to_instant(F.col("pickup_timestamp")), F.col("duration_minutes"))
    known = rides.where("ride_id is not null and booking_timestamp is not null").withColumn("dropoff_at", dropoff_at)
    outcome = {
        "driver_rides": F.lit(1),
        "driver_cancelled": F.when(F.col("ride_status_id") == CANCELLED, 1).otherwise(0),
        "driver_rated": F.when(F.col("rating").isNotNull(), 1).otherwise(0),
        "driver_rating": F.coalesce(F.col("rating").cast("long"), F.lit(0)),
    }

    passengers = known.select(_named("passenger", "passenger_id").alias("key"), booked.alias("at"), F.lit(1).alias("passenger_rides"))
    cities = known.select(_named("city", "pickup_city_id").alias("key"), booked.alias("at"), F.lit(1).alias("city_rides"))
    drivers = known.where("dropoff_at is not null").select(
        _named("driver", "driver_id").alias("key"), ended.alias("at"), *[v.alias(c) for c, v in outcome.items()])
    events = passengers.unionByName(cities, allowMissingColumns=True).unionByName(drivers, allowMissingColumns=True)

    # a ride whose given times let it end before it was booked is no history of its own
    own = F.col("driver_id").isNotNull() & (ended >= booked - MONTH) & (ended < booked)
    ride = F.struct("ride_id", "booking_timestamp", *[F.when(own, v).otherwise(0).alias(c) for c, v in outcome.items()])
    spans = F.array(*[
        F.struct(_named(kind, column).alias("key"), (booked - length).alias("begins"), booked.alias("ends"))
        for kind, column, length in [("passenger", "passenger_id", MONTH), ("city", "pickup_city_id", MICROS_PER_HOUR),
                                     ("driver", "driver_id", MONTH)]])
    sums = trailing_sums(events, known.withColumn("id", ride).select("id", F.inline(spans)))
    others = {c: F.col(c) - F.col(f"id.{c}") for c in outcome}
    return sums.select(
        "id.ride_id", "id.booking_timestamp",
        F.col("passenger_rides").alias("passenger_rides_30d"), F.col("city_rides").alias("city_rides_1h"),
        others["driver_rides"].alias("driver_rides_30d"), others["driver_cancelled"].alias("driver_cancelled_30d"),
        F.try_divide(others["driver_rating"], others["driver_rated"]).alias("driver_rating_30d"))

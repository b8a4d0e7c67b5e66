"""Trips as open data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.time import local_text_to_instant
from tarmac.plans import inputs
from tarmac.plans.analytics import COMPLETED

LEVELS = ("hour", "day", "month")


def publish_open_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed trips, as exact in time as five passengers a group allow."""
    rides = inputs.rides_table(spark, data_dir).where(F.col("ride_status_id") == COMPLETED)
    return release_trips(rides.withColumn("pickup_at", local_text_to_instant(F.col("pickup_timestamp"))))


def release_trips(trips: DataFrame, k: int = 5) -> DataFrame:
    """Trips between the same cities in the same hour, day or month that at least ``k`` different passengers took.

    A trip is released at the first of these levels at which its group is large enough; groups hold only trips that no
    earlier level released. The rest is withheld, as are trips without ``pickup_at``. City ids may be NULL.

    All trips of a route and hour share their fate, so levels are decided on distinct passengers per route and hour.
    """
    trips = trips.where("pickup_at is not null").select(
        F.struct("pickup_city_id", "dropoff_city_id").alias("route"), F.date_trunc("hour", "pickup_at").alias("hour"),
        "passenger_id", "distance_miles", "total_fare")
    waiting = trips.where("passenger_id is not null").select("route", "hour", "passenger_id").distinct()
    hours = trips.select("route", "hour").distinct()
    released = []
    for level in LEVELS:
        start = F.date_trunc(level, "hour")
        groups = (waiting.groupBy("route", start.alias("period_start")).agg(F.count_distinct("passenger_id").alias("n"))
                  .where(F.col("n") >= k).drop("n"))
        placed = hours.withColumn("period_start", start)
        released.append(placed.join(groups, ["route", "period_start"], "left_semi").withColumn("level", F.lit(level)))
        hours = placed.join(groups, ["route", "period_start"], "left_anti").drop("period_start")
        waiting = (waiting.withColumn("period_start", start).join(groups, ["route", "period_start"], "left_anti")
                   .drop("period_start"))
    by_hour = released[0].unionByName(released[1]).unionByName(released[2])
    return trips.join(by_hour, ["route", "hour"]).select(
        "route.pickup_city_id", "route.dropoff_city_id", "level", "period_start",
        *[F.round(c).try_cast("long").alias(c) for c in ("distance_miles", "total_fare")])

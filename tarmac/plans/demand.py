"""Fleet planning: how many rides run at once, and how many bookings to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.time import add_minutes, local_text_to_instant
from tarmac.plans import inputs
from tarmac.plans.analytics import COMPLETED

HOURS_PER_WEEK = 168


def peak_concurrent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup city and UTC day, the most completed rides under way at one moment, to size the fleet."""
    pickup_at = local_text_to_instant(F.col("pickup_timestamp"))
    rides = (inputs.rides_table(spark, data_dir).where((F.col("ride_status_id") == COMPLETED) & (F.col("duration_minutes") > 0))
             .select("pickup_city_id", pickup_at.alias("pickup_at"), "duration_minutes"))
    return most_at_once(rides)


def most_at_once(rides: DataFrame) -> DataFrame:
    """The peak of rides under way, from ``pickup_at`` up to but not including ``duration_minutes`` later.

    A ride counts on every UTC date on which it was under way. ``peak_at`` is the date's earliest moment with the
    peak: 00:00 if rides of the day before already reach it. Rides without a pickup time are left out.

    Every ride becomes changes of the number under way, added up per moment before they are shuffled. Running totals
    are taken inside each minute and linked through one row per city and minute, so that a busy city is split.
    """
    start, end = F.col("pickup_at"), F.col("_end")
    last_moment = F.timestamp_micros(F.unix_micros(end) - 1)
    days = F.sequence(F.to_date(start), F.to_date(last_moment))
    starts = F.transform(days, lambda d: F.struct(
        F.greatest(d.cast("timestamp"), start).alias("at"), F.lit(1).alias("rides"),
        F.when(d == F.to_date(start), 1).otherwise(0).alias("change")))
    ends = F.array(F.struct(end.alias("at"), F.lit(0).alias("rides"), F.lit(-1).alias("change")))
    moments = (rides.where(start.isNotNull()).withColumn("_end", add_minutes(start, F.col("duration_minutes")))
               .select("pickup_city_id", F.inline(F.concat(starts, ends)))
               .groupBy("pickup_city_id", "at").agg(F.sum("rides").alias("rides"), F.sum("change").alias("change"))
               .withColumn("minute", F.date_trunc("minute", "at")))
    earlier = Window.partitionBy("city").orderBy("from").rowsBetween(Window.unboundedPreceding, -1)
    carried = (moments.groupBy(F.col("pickup_city_id").alias("city"), F.col("minute").alias("from"))
               .agg(F.sum("change").alias("change"))
               .select("city", "from", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried")))
    linked = moments.join(carried, F.col("pickup_city_id").eqNullSafe(F.col("city")) & (F.col("minute") == F.col("from")))
    within = Window.partitionBy("pickup_city_id", "minute").orderBy("at")
    under_way = F.col("carried") + F.sum("change").over(within)
    best = F.max(F.struct("under_way", (-F.unix_micros("at")).alias("earliest")))
    per_day = (linked.withColumn("under_way", under_way).groupBy("pickup_city_id", F.to_date("at").alias("ride_date"))
               .agg(F.sum("rides").alias("rides"), best.alias("best")))
    return per_day.where("rides > 0").select(
        "pickup_city_id", "ride_date", "rides", F.col("best.under_way").alias("peak_rides"),
        F.timestamp_micros(-F.col("best.earliest")).alias("peak_at"))


def hourly_demand_forecast(spark: SparkSession, data_dir: str, start: str = "2026-04-20 00:00:00") -> DataFrame:
    """Expected and actual bookings per pickup city and hour for the week from ``start`` (UTC), to position drivers."""
    return forecast_week(inputs.rides_table(spark, data_dir), start)


def forecast_week(rides: DataFrame, start: str, weeks: int = 8, smoothing: float = 10.0) -> DataFrame:
    """Bookings expected in each of the 168 hours from ``start`` for every city with an earlier booking.

    A city's expected week is its last week's bookings, grown or shrunk as all cities together were in that week (to
    half or double at most). It is spread over the hours as the city's bookings of the last ``weeks`` weeks were. The
    shares are drawn to those of all cities, and these to an even spread, as if every hour of the week had
    ``smoothing`` more bookings of that kind: a small city has too few to tell its hours apart. Only rides booked
    before ``start`` matter to the forecast; ``actual`` counts those booked in the hour itself.
    """
    begin = F.lit(start).cast("timestamp")
    hours = (rides.where("ride_id is not null and booking_timestamp is not null and pickup_city_id is not null")
             .groupBy("pickup_city_id", F.date_trunc("hour", "booking_timestamp").alias("hour_start"))
             .agg(F.count(F.lit(1)).alias("n"))
             .withColumn("ahead", F.floor((F.unix_seconds("hour_start") - F.unix_seconds(begin)) / 3600)))
    past = hours.where("ahead < 0").select("pickup_city_id", "n", F.pmod("ahead", F.lit(HOURS_PER_WEEK)).alias("hour"),
                                           F.floor(-(F.col("ahead") + 1) / HOURS_PER_WEEK).alias("weeks_ago"))
    recent = F.when(F.col("weeks_ago") < weeks, F.col("n")).otherwise(0)
    last, before = (F.sum(F.when(F.col("weeks_ago") == w, F.col("n")).otherwise(0)) for w in (0, 1))

    # one row per city: the totals of all cities are taken over those rows
    everywhere = Window.partitionBy()
    growth = F.try_divide(F.sum("last_week").over(everywhere), F.sum("week_before").over(everywhere))
    cities = (past.groupBy("pickup_city_id").agg(last.alias("last_week"), before.alias("week_before"),
                                                 F.sum(recent).alias("city_total"))
              .withColumns({"growth": F.greatest(F.lit(0.5), F.least(F.lit(2.0), F.coalesce(growth, F.lit(1.0)))),
                            "total": F.sum("city_total").over(everywhere)}))
    all_cities = past.groupBy("hour").agg(F.sum(recent).alias("hour_total"))
    own = past.groupBy("pickup_city_id", "hour").agg(F.sum(recent).alias("own"))

    week = (cities.withColumn("hour", F.explode(F.expr(f"sequence(0L, {HOURS_PER_WEEK - 1}L)")))
            .join(all_cities, "hour", "left").join(own, ["pickup_city_id", "hour"], "left")
            .fillna(0, ["hour_total", "own"]))
    prior = smoothing * HOURS_PER_WEEK
    common = (F.col("hour_total") + smoothing) / (F.col("total") + prior)
    share = (F.col("own") + prior * common) / (F.col("city_total") + prior)
    actual = hours.where(F.col("ahead").between(0, HOURS_PER_WEEK - 1)).select(
        "pickup_city_id", F.col("ahead").alias("hour"), F.col("n").alias("actual"))
    return week.join(actual, ["pickup_city_id", "hour"], "left").select(
        "pickup_city_id", F.timestamp_seconds(F.unix_seconds(begin) + F.col("hour") * 3600).alias("hour_start"),
        (F.col("last_week") * F.col("growth") * share).alias("forecast"), F.coalesce("actual", F.lit(0)).alias("actual"))

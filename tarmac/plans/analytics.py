"""Reports over rides: one staged row per ride_id, the first seen (see ``inputs.rides_table``).

Every report is a grouped aggregate with map-side partial aggregation, so a
hot city, passenger or driver is reduced on each map task before the shuffle.
Sums and averages ignore NULLs and are NULL when no value is left; shares and
ratios are NULL rather than an error when their denominator is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.time import local_text_to_instant, minutes_between
from tarmac.operators.broadcast import bounded_broadcast
from tarmac.operators.sequence import with_next
from tarmac.operators.topk import top_k_per_group
from tarmac.plans import inputs

COMPLETED, CANCELLED = 1, 2


def _completed() -> F.Column:
    return F.col("ride_status_id") == COMPLETED


def city_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    r = inputs.rides_table(spark, data_dir)
    return (r.groupBy("pickup_city_id", F.to_date("booking_timestamp").alias("booking_date"))
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.count_if(_completed()).alias("completed"),
                 F.count_if(F.col("ride_status_id") == CANCELLED).alias("cancelled"),
                 F.sum("total_fare").alias("fare_total"),
                 F.sum("tip_amount").alias("tip_total"),
                 F.avg("distance_miles").alias("avg_distance")))


def driver_leaderboard_top10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    r = inputs.rides_table(spark, data_dir)
    per_driver = (r.where(_completed() & F.col("pickup_city_id").isNotNull() & F.col("driver_id").isNotNull())
                  .groupBy("pickup_city_id", "driver_id")
                  .agg(F.count(F.lit(1)).alias("completed_rides"), F.sum("total_fare").alias("fare_total")))
    top = top_k_per_group(per_driver, ["pickup_city_id"],
                          [F.col("completed_rides").desc(), F.col("driver_id").asc()], k, salt_col="driver_id")
    return top.select("pickup_city_id", "rank", "driver_id", "completed_rides", "fare_total")


def passenger_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    r = inputs.rides_table(spark, data_dir).where(F.col("passenger_id").isNotNull())
    return (r.groupBy("passenger_id")
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.count_if(_completed()).alias("completed"),
                 F.sum(F.when(_completed(), F.col("total_fare"))).alias("spend"),
                 F.min("booking_timestamp").alias("first_booking"),
                 F.max("booking_timestamp").alias("last_booking"),
                 F.avg("rating").alias("avg_rating")))


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    r = inputs.rides_table(spark, data_dir)
    per = r.groupBy("payment_method_id").agg(F.count(F.lit(1)).alias("rides"),
                                             F.sum("total_fare").alias("fare_total"))
    # the aggregate has one row per payment method: the share's total is taken over those rows
    per = per.withColumn("share", F.try_divide(F.col("rides"), F.sum("rides").over(Window.partitionBy())))
    labels = bounded_broadcast(inputs.lookups(spark, data_dir)["map_payment_methods"]
                               .select(F.col("payment_method_id").alias("_id"), "payment_method"))
    out = per.join(labels, per["payment_method_id"] == labels["_id"], "left")
    return out.select("payment_method_id", "payment_method", "rides", F.col("share").cast("double"), "fare_total")


def cancellation_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    r = inputs.rides_table(spark, data_dir)
    per = (r.groupBy("pickup_city_id", "cancellation_reason_id")
           .agg(F.count_if(F.col("ride_status_id") == CANCELLED).alias("cancelled"),
                F.count(F.lit(1)).alias("_all")))
    city_rides = F.sum("_all").over(Window.partitionBy("pickup_city_id"))
    return (per.withColumn("city_share", F.try_divide(F.col("cancelled"), city_rides).cast("double"))
            .where(F.col("cancelled") > 0)
            .select("pickup_city_id", "cancellation_reason_id", "cancelled", "city_share"))


def surge_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    r = inputs.rides_table(spark, data_dir)
    hour = F.hour(local_text_to_instant(F.col("pickup_timestamp")))
    r = r.withColumn("hour_of_day", hour).where(F.col("hour_of_day").isNotNull())
    surged = F.count_if(F.col("surge_multiplier") > 1.0)
    return (r.groupBy("hour_of_day")
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.avg("surge_multiplier").alias("avg_surge"),
                 F.try_divide(surged, F.count("surge_multiplier")).cast("double").alias("surged_share")))


def tip_rate_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    r = inputs.rides_table(spark, data_dir).where(_completed())
    both = F.col("tip_amount").isNotNull() & F.col("subtotal").isNotNull()
    tips = F.sum(F.when(both, F.col("tip_amount")))
    base = F.sum(F.when(both, F.col("subtotal")))
    return (r.groupBy("payment_method_id")
            .agg(F.count(F.lit(1)).alias("completed"),
                 F.count_if(F.col("tip_amount") > 0).alias("tipped"),
                 F.avg("tip_amount").alias("avg_tip"),
                 F.when(base != 0, tips / base).alias("tip_ratio")))


def driver_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    r = inputs.rides_table(spark, data_dir).where(F.col("driver_id").isNotNull())
    return (r.groupBy("driver_id")
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.count("rating").alias("rated_rides"),
                 F.avg("rating").alias("avg_rating"),
                 F.min("driver_rating").alias("min_driver_rating"),
                 F.max("driver_rating").alias("max_driver_rating")))


def vehicle_type_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    r = inputs.rides_table(spark, data_dir)
    return (r.groupBy("vehicle_type_id", F.to_date("booking_timestamp").alias("booking_date"))
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.count_distinct("vehicle_id").alias("vehicles"),
                 F.coalesce(F.sum(F.when(_completed(), F.col("duration_minutes"))), F.lit(0)).cast("long")
                 .alias("minutes")))


def city_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    r = inputs.rides_table(spark, data_dir)
    return (r.groupBy("pickup_city_id", "dropoff_city_id")
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.avg("distance_miles").alias("avg_distance"),
                 F.avg("total_fare").alias("avg_fare")))


def approx_distinct_passengers_city_day(spark: SparkSession, data_dir: str, log_size: int = 14) -> DataFrame:
    """HyperLogLog estimate from a sketch of 2 ** ``log_size`` cells, near exact for small groups and within 5% for all."""
    r = inputs.rides_table(spark, data_dir)
    return (r.groupBy("pickup_city_id", F.to_date("booking_timestamp").alias("booking_date"))
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("passenger_id", F.lit(log_size))), F.lit(0))
                 .cast("double").alias("passengers_estimate")))


def approx_fare_quantiles_city(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna style sketch: rank error at most n / ``accuracy``."""
    r = (inputs.rides_table(spark, data_dir)
         .where(_completed() & F.col("pickup_city_id").isNotNull() & F.col("total_fare").isNotNull()))
    q = F.percentile_approx("total_fare", [0.5, 0.9, 0.99], accuracy)
    per = r.groupBy("pickup_city_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per.select("pickup_city_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def driver_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days are first reduced to distinct (driver, day) pairs, so windows see one row per day."""
    r = (inputs.rides_table(spark, data_dir)
         .where(F.col("driver_id").isNotNull() & F.col("booking_timestamp").isNotNull()))
    days = r.select("driver_id", F.to_date("booking_timestamp").alias("day")).distinct()
    w = Window.partitionBy("driver_id").orderBy("day")
    islands = days.withColumn("_island", F.date_sub(F.col("day"), F.row_number().over(w)))
    runs = islands.groupBy("driver_id", "_island").agg(F.count(F.lit(1)).alias("_len"),
                                                         F.min("day").alias("_first"), F.max("day").alias("_last"))
    return (runs.groupBy("driver_id")
            .agg(F.sum("_len").alias("active_days"), F.min("_first").alias("first_day"),
                 F.max("_last").alias("last_day"), F.max("_len").cast("int").alias("longest_streak")))


def driver_vehicle_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    r = inputs.rides_table(spark, data_dir).where(F.col("driver_id").isNotNull() & F.col("vehicle_id").isNotNull())
    return (r.groupBy("driver_id", "vehicle_id")
            .agg(F.count(F.lit(1)).alias("rides"), F.min("booking_timestamp").alias("first_booking"),
                 F.max("booking_timestamp").alias("last_booking")))


def passenger_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    r = (inputs.rides_table(spark, data_dir)
         .where(F.col("passenger_id").isNotNull() & F.col("booking_timestamp").isNotNull()))
    weeks = (r.select("passenger_id", F.to_date(F.date_trunc("week", "booking_timestamp")).alias("week"))
             .distinct())
    cohorts = weeks.groupBy("passenger_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (weeks.join(cohorts, "passenger_id")
              .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
              .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active")))
    return active.join(sizes, "cohort_week").select("cohort_week", "week_offset", "cohort_size", "active")


def driver_earnings_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and UTC booking day: rides, completed rides, fares without tips and tips of completed rides."""
    r = inputs.rides_table(spark, data_dir).where(F.col("driver_id").isNotNull())
    return (r.groupBy("driver_id", F.to_date("booking_timestamp").alias("booking_date"))
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.count_if(_completed()).alias("completed"),
                 F.sum(F.when(_completed(), F.col("subtotal"))).alias("fares"),
                 F.sum(F.when(_completed(), F.col("tip_amount"))).alias("tips")))


def _ride_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each completed ride with a driver, parsable pickup and duration, and the gap to the driver's next pickup.

    Rides are ordered by pickup time, then ride_id; the neighbour lookup is
    split by pickup day, so a driver with a large share of all rides is not
    handled by one task.
    """
    r = inputs.rides_table(spark, data_dir).where(_completed())
    pickup_at = local_text_to_instant(F.col("pickup_timestamp"))
    t = (r.select("driver_id", "ride_id", "duration_minutes", pickup_at.alias("pickup_at"))
         .where(F.col("driver_id").isNotNull() & F.col("pickup_at").isNotNull() & F.col("duration_minutes").isNotNull())
         .withColumn("_order", F.struct("pickup_at", "ride_id")))
    t = with_next(t, "driver_id", "_order", "pickup_at", "_next_pickup", bucket=F.date_trunc("day", "pickup_at"))
    dropoff = F.timestamp_add("MINUTE", F.col("duration_minutes"), F.col("pickup_at"))
    return t.withColumn("_gap", minutes_between(F.col("_next_pickup"), dropoff))


def _gap_summary(gaps: DataFrame, *keys) -> DataFrame:
    idle = F.when(F.col("_gap") >= 0, F.col("_gap"))
    return gaps.groupBy(*keys).agg(F.count(F.lit(1)).alias("rides"), F.count("_gap").alias("gaps"),
                                   F.avg(idle).alias("avg_gap_minutes"), F.max(idle).alias("max_gap_minutes"),
                                   F.count_if(F.col("_gap") < 0).alias("overlaps"))


def driver_shift_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver: idle time between a completed ride's dropoff and the pickup of the driver's next one.

    ``overlaps`` counts next pickups before the dropoff (a double-booked driver); they are no idle time, so the
    average and the longest gap leave them out.
    """
    return _gap_summary(_ride_gaps(spark, data_dir), "driver_id")


def driver_shift_gaps_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same per driver and UTC pickup day of the earlier ride of each gap."""
    gaps = _ride_gaps(spark, data_dir)
    return _gap_summary(gaps, "driver_id", F.to_date("pickup_at").alias("pickup_date"))


def driver_utilization_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and UTC pickup day: rides, minutes driven on completed rides, and the span they cover.

    Rides need a driver and a parsable pickup time. ``busy_minutes`` sums the
    duration of completed rides; ``span_minutes`` runs from the day's first
    pickup to its last dropoff; ``utilization`` is busy over span, NULL when
    the span is not positive. Overlapping rides each count in full, so a
    double-booked driver may exceed 1.
    """
    r = inputs.rides_table(spark, data_dir)
    pickup_at = local_text_to_instant(F.col("pickup_timestamp"))
    t = (r.select("driver_id", "ride_status_id", "duration_minutes", pickup_at.alias("pickup_at"))
         .where(F.col("driver_id").isNotNull() & F.col("pickup_at").isNotNull()))
    dropoff_at = F.timestamp_add("MINUTE", F.col("duration_minutes"), F.col("pickup_at"))
    per_day = (t.groupBy("driver_id", F.to_date("pickup_at").alias("pickup_date"))
               .agg(F.count(F.lit(1)).alias("rides"),
                    F.coalesce(F.sum(F.when(_completed(), F.col("duration_minutes"))), F.lit(0)).cast("long")
                    .alias("busy_minutes"),
                    F.min("pickup_at").alias("first_pickup"), F.max(dropoff_at).alias("last_dropoff")))
    span = minutes_between(F.col("last_dropoff"), F.col("first_pickup"))
    return per_day.select("driver_id", "pickup_date", "rides", "busy_minutes", "first_pickup", "last_dropoff",
                          span.alias("span_minutes"),
                          F.when(span > 0, F.col("busy_minutes") / span).alias("utilization"))

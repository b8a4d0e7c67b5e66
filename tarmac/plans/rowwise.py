"""Row-level derivations over staged rides: fares, times, text and codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.codes import cancellation_code as code_of
from tarmac.functions.fares import DEFAULT_BASE, DEFAULT_PER_MILE, DEFAULT_PER_MINUTE, round_cents, with_fares
from tarmac.functions.text import capitalize, one_line
from tarmac.functions.time import (add_minutes, iso_text, local_text_to_instant, minutes_between,
                                   processing_time, to_event_time)
from tarmac.operators.broadcast import bounded_broadcast
from tarmac.plans import inputs
from tarmac.schema import RIDE_COLUMNS


def fare_breakdown(spark: SparkSession, data_dir: str, base: float = DEFAULT_BASE,
                   per_mile: float = DEFAULT_PER_MILE, per_minute: float = DEFAULT_PER_MINUTE) -> DataFrame:
    """Fares recomputed from distance, duration, surge and tip; delivered fares are ignored."""
    s = inputs.staged_table(spark, data_dir)
    f = with_fares(s, F.col("distance_miles"), F.col("duration_minutes"), F.col("surge_multiplier"),
                   F.col("tip_amount"), base, per_mile, per_minute, prefix="x_")
    return f.select("ride_id", *[F.col(f"x_{c}").alias(c) for c in ("distance_fare", "time_fare", "subtotal",
                                                                     "total_fare")])


def vehicle_type_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride priced with its own vehicle type's rates, against the fare delivered."""
    s = inputs.staged_table(spark, data_dir)
    rates = bounded_broadcast(inputs.lookups(spark, data_dir)["map_vehicle_types"]
                              .select(F.col("vehicle_type_id").alias("_vt"), "base_rate", "per_mile", "per_minute"))
    j = s.join(rates, s["vehicle_type_id"] == rates["_vt"], "left")
    f = with_fares(j, F.col("distance_miles"), F.col("duration_minutes"), F.col("surge_multiplier"),
                   F.col("tip_amount"), F.col("base_rate"), F.col("per_mile"), F.col("per_minute"), prefix="rc_")
    f = f.withColumn("_diff", F.col("rc_total_fare") - F.col("total_fare"))
    return f.select("ride_id", "vehicle_type_id", F.col("total_fare").alias("delivered_total"),
                    F.col("rc_total_fare").alias("rate_card_total"),
                    round_cents(F.col("_diff")).alias("difference"))


def trip_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    s = inputs.staged_table(spark, data_dir)
    pickup_at = local_text_to_instant(F.col("pickup_timestamp"))
    t = s.select("ride_id", "booking_timestamp", "duration_minutes", "dropoff_timestamp", pickup_at.alias("pickup_at"))
    dropoff_at = add_minutes(F.col("pickup_at"), F.col("duration_minutes"))
    return t.select("ride_id", "pickup_at", dropoff_at.alias("dropoff_at"),
                    minutes_between(F.col("pickup_at"), F.col("booking_timestamp")).alias("lead_minutes"),
                    (local_text_to_instant(F.col("dropoff_timestamp")) == dropoff_at).alias("dropoff_matches"))


def iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    s = inputs.staged_table(spark, data_dir)
    return s.select("ride_id", "booking_timestamp", iso_text(F.col("booking_timestamp")).alias("booking_iso"))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    s = inputs.staged_table(spark, data_dir)
    return s.select("ride_id", one_line(F.col("pickup_address")).alias("pickup_address"),
                    one_line(F.col("dropoff_address")).alias("dropoff_address"),
                    capitalize(F.col("vehicle_model")).alias("vehicle_model"))


def cancellation_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled means the status matches a lookup row that is not completed."""
    s = inputs.staged_table(spark, data_dir)
    statuses = (inputs.lookups(spark, data_dir)["map_ride_statuses"]
                .groupBy(F.col("ride_status_id").alias("_st"))
                .agg(F.bool_or(F.col("is_completed") == F.lit(False)).alias("_cancelled")))
    j = s.join(bounded_broadcast(statuses), s["ride_status_id"] == F.col("_st"), "left")
    return j.select("ride_id", "ride_status_id", "cancellation_reason_id",
                    code_of(F.col("_cancelled"), F.col("cancellation_reason_id")).alias("cancellation_code"))


def bulk_cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk rows whose booking time or rating loses information when staged; one row per problem."""
    b = inputs.backfill(spark, data_dir)
    text = F.col("booking_timestamp").cast("string")
    bad_time = text.isNotNull() & to_event_time(text).isNull()
    fractional = F.col("rating").isNotNull() & (F.col("rating") != F.floor(F.col("rating")))
    problems = F.filter(F.array(F.when(bad_time, F.lit("bad_booking_timestamp")),
                                F.when(fractional, F.lit("fractional_rating"))), lambda p: p.isNotNull())
    return (b.select("ride_id", text.alias("booking_text"), F.col("rating").cast("double").alias("rating"),
                     F.explode(problems).alias("problem"))
            .select("ride_id", "problem", "booking_text", "rating"))


def processing_time_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged ride with the clock of the query processing it (one value per batch)."""
    return inputs.staged_table(spark, data_dir).select("ride_id", processing_time().alias("processed_at"))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """A quick look: any ``n`` rows of the bulk table (the limit is the feature)."""
    return inputs.backfill(spark, data_dir).limit(n)


def union_ride_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed streamed rides and cast bulk rides in one batch, duplicates kept."""
    return inputs.staged_table(spark, data_dir).select(*RIDE_COLUMNS)

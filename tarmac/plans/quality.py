"""Data checks over the topic, the bulk files, the staged rides and the lookups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.fares import with_fares
from tarmac.functions.payload import decode_payload, object_keys, parse_json_object
from tarmac.functions.time import to_event_time
from tarmac.operators.broadcast import bounded_broadcast
from tarmac.plans import inputs
from tarmac.plans.staging import BULK_FLOW, MESSAGE_FLOW, decode_messages
from tarmac.schema import DELIVERED_SCHEMA, LOOKUP_TABLES, RIDE_COLUMNS


def _stack(pairs: list[tuple[str, list[Column]]], names: list[str]) -> Column:
    """``stack`` of one row per (label, values) pair, as a generator column."""
    args: list[Column] = []
    for label, values in pairs:
        args.append(F.lit(label))
        args.extend(values)
    return F.stack(F.lit(len(pairs)), *args).alias(*names)


def cross_flow_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides delivered by both flows; identical when some pair agrees in all 43 columns."""
    s = inputs.staged_table(spark, data_dir, with_flow=True).where(F.col("ride_id").isNotNull())
    per_version = s.groupBy(*RIDE_COLUMNS).agg(
        F.count_if(F.col("flow") == MESSAGE_FLOW).alias("_m"), F.count_if(F.col("flow") == BULK_FLOW).alias("_b"))
    per_ride = per_version.groupBy("ride_id").agg(
        F.sum("_m").alias("message_rows"), F.sum("_b").alias("bulk_rows"),
        F.bool_or((F.col("_m") > 0) & (F.col("_b") > 0)).alias("identical"))
    return per_ride.where((F.col("message_rows") > 0) & (F.col("bulk_rows") > 0))


def ride_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    s = inputs.staged_table(spark, data_dir).where(F.col("ride_id").isNotNull())
    per = s.groupBy("ride_id").agg(F.count_distinct("driver_id").alias("drivers"),
                                   F.array_sort(F.collect_set("driver_id")).alias("driver_ids"),
                                   F.count_distinct("vehicle_id").alias("vehicles"))
    return per.where(F.col("drivers") >= 2).select("ride_id", "drivers", "driver_ids", "vehicles")


# Ride id columns and the lookup (table, key) each must match.
LOOKUP_KEYS: list[tuple[str, str, str]] = [
    ("vehicle_make_id", "map_vehicle_makes", "vehicle_make_id"),
    ("vehicle_type_id", "map_vehicle_types", "vehicle_type_id"),
    ("ride_status_id", "map_ride_statuses", "ride_status_id"),
    ("payment_method_id", "map_payment_methods", "payment_method_id"),
    ("pickup_city_id", "map_cities", "city_id"),
    ("cancellation_reason_id", "map_cancellation_reasons", "cancellation_reason_id"),
]


def orphan_lookup_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride ids (NULL included) that no lookup row matches, with their staged row counts."""
    s = inputs.staged_table(spark, data_dir).select(*[c for c, _, _ in LOOKUP_KEYS])
    tables = inputs.lookups(spark, data_dir)
    for i, (col, table, key) in enumerate(LOOKUP_KEYS):
        keys = bounded_broadcast(tables[table].select(F.col(key).alias(f"_k{i}")).distinct())
        s = s.join(keys, s[col] == keys[f"_k{i}"], "left")
    pairs = [(col, [F.col(col), F.col(f"_k{i}").isNotNull()]) for i, (col, _, _) in enumerate(LOOKUP_KEYS)]
    long = s.select(_stack(pairs, ["column_name", "id", "_matched"]))
    return (long.where(~F.col("_matched")).groupBy("column_name", "id")
            .agg(F.count(F.lit(1)).alias("staged_rows")))


FARE_FIELDS = ["distance_fare", "time_fare", "subtotal", "total_fare"]


def fare_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    s = inputs.staged_table(spark, data_dir)
    f = with_fares(s, F.col("distance_miles"), F.col("duration_minutes"), F.col("surge_multiplier"),
                   F.col("tip_amount"), prefix="x_")
    pairs = [(name, [F.col(name), F.col(f"x_{name}")]) for name in FARE_FIELDS]
    long = f.select("ride_id", _stack(pairs, ["field", "delivered", "expected"]))
    d, e = F.col("delivered"), F.col("expected")
    differs = (d.isNotNull() & e.isNotNull() & (F.abs(d - e) > 0.005)) | (d.isNull() != e.isNull())
    return long.where(differs)


def message_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads (byte-exact) sent two or more times."""
    m = inputs.messages(spark, data_dir).where(F.col("value").isNotNull())
    per = (m.groupBy("value").agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_sent"),
                                  F.max("timestamp").alias("last_sent"))
           .where(F.col("copies") >= 2))
    ride_id = parse_json_object(decode_payload(F.col("value")), T.StructType([DELIVERED_SCHEMA["ride_id"]]))["ride_id"]
    return per.select("value", ride_id.alias("ride_id"), "copies", "first_sent", "last_sent")


def null_profile_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    s = inputs.staged_table(spark, data_dir)
    counts = s.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(F.col(c).isNull()).alias(c) for c in RIDE_COLUMNS])
    pairs = [(c, [F.col(c), F.col("_rows")]) for c in RIDE_COLUMNS]
    return counts.select(_stack(pairs, ["column_name", "null_rows", "rows"]))


def passenger_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = inputs.staged_table(spark, data_dir).where(F.col("passenger_id").isNotNull())
    per = s.groupBy("passenger_id").agg(F.count_distinct("passenger_name").alias("names"),
                                        F.count_distinct("passenger_email").alias("emails"),
                                        F.count_distinct("passenger_phone").alias("phones"),
                                        F.count_distinct("ride_id").alias("rides"))
    return per.where((F.col("names") >= 2) | (F.col("emails") >= 2) | (F.col("phones") >= 2))


LOOKUP_IDS = {
    "map_vehicle_makes": "vehicle_make_id", "map_vehicle_types": "vehicle_type_id",
    "map_ride_statuses": "ride_status_id", "map_payment_methods": "payment_method_id",
    "map_cities": "city_id", "map_cancellation_reasons": "cancellation_reason_id",
}


def lookup_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup ids held by two or more rows; exact copies count once in ``distinct_rows``."""
    tables = inputs.lookups(spark, data_dir)
    parts = []
    for name in LOOKUP_TABLES:
        t = tables[name]
        id_col = LOOKUP_IDS[name]
        per_row = t.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_id = per_row.groupBy(F.col(id_col).alias("id")).agg(F.sum("_n").alias("rows"),
                                                                F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(per_id.select(F.lit(name).alias("lookup"), F.col("id").cast("long"), "rows", "distinct_rows"))
    return reduce(DataFrame.unionByName, parts).where(F.col("rows") >= 2)


def topic_offset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    m = inputs.messages(spark, data_dir)
    per = m.groupBy("partition").agg(F.count(F.lit(1)).alias("messages"), F.min("offset").alias("min_offset"),
                                     F.max("offset").alias("max_offset"), F.min("timestamp").alias("first_sent"),
                                     F.max("timestamp").alias("last_sent"),
                                     F.count_if(F.col("value").isNull()).alias("null_values"))
    gaps = F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")
    return per.select("partition", "messages", "min_offset", "max_offset", gaps.alias("gaps"),
                      "first_sent", "last_sent", "null_values")


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per send day: how late messages arrive relative to their booking time."""
    m = inputs.messages(spark, data_dir)
    ride = parse_json_object(decode_payload(F.col("value")), T.StructType([DELIVERED_SCHEMA["booking_timestamp"]]))
    t = m.select("timestamp", ride["booking_timestamp"].alias("_text"))
    t = t.select(F.to_date("timestamp").alias("send_date"), to_event_time(F.col("_text")).alias("_b"), "timestamp")
    late = F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("_b"))
    t = t.withColumn("_late", late)
    sec = 1_000_000
    return t.groupBy("send_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_b").isNull()).alias("no_event_time"),
        F.count_if(F.col("_late") > 180 * sec).alias("beyond_3_minutes"),
        F.count_if(F.col("_late") > 86_400 * sec).alias("beyond_1_day"),
        F.count_if(F.col("_late") > 31 * 86_400 * sec).alias("beyond_31_days"),
        F.count_if(F.col("_late") < 0).alias("early"),
        F.max(F.expr(f"_late div {sec}")).alias("max_lateness_seconds"))


def late_ride_backfill_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per booking day, the rides that its first report missed (see ``late_rides``), to decide how long to reprocess."""
    return late_rides(inputs.rides_table(spark, data_dir), inputs.staged_table(spark, data_dir, with_flow=True))


def late_rides(rides: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Rides per booking day, and those that arrived after the day was first reported, at the next midnight (UTC).

    ``rides`` has one row per ride, ``deliveries`` every staged row with its ``flow`` and ``sent_at``. A ride arrives
    with its first message; bulk rides have no known arrival and count as on time. ``days_to_99_percent`` is the
    number of days after the first report that a report needs to hold 99% of the day's rides.
    """
    arrivals = deliveries.where(F.col("ride_id").isNotNull()).groupBy("ride_id").agg(
        F.min("sent_at").alias("_arrived"), F.bool_or(F.col("flow") == BULK_FLOW).alias("_bulk"))
    r = (rides.where(F.col("ride_id").isNotNull() & F.col("booking_timestamp").isNotNull())
         .select("ride_id", "total_fare", F.to_date("booking_timestamp").alias("booking_date"))
         .join(arrivals, "ride_id", "left"))
    reported = F.date_add("booking_date", 1).cast("timestamp")
    late = ~F.col("_bulk") & (F.col("_arrived") >= reported)
    days = F.when(late, F.timestamp_diff("DAY", reported, F.col("_arrived")) + 1).otherwise(0)
    # one row per day and delay: the running share below never sees single rides
    per_delay = r.withColumn("_days", days.cast("int")).groupBy("booking_date", "_days").agg(
        F.count(F.lit(1)).alias("_rides"), F.sum("total_fare").alias("_fares"), F.max("_arrived").alias("_last"))
    day = Window.partitionBy("booking_date")
    arrived = F.sum("_rides").over(day.orderBy("_days"))
    enough = arrived * 100 >= F.sum("_rides").over(day) * 99
    is_late = F.col("_days") > 0
    return per_delay.withColumn("_enough", enough).groupBy("booking_date").agg(
        F.sum("_rides").alias("rides"),
        F.coalesce(F.sum(F.when(is_late, F.col("_rides"))), F.lit(0)).cast("long").alias("late_rides"),
        F.sum(F.when(is_late, F.col("_fares"))).alias("late_fares"),
        F.max(F.when(is_late, F.col("_last"))).alias("last_arrival"),
        F.min(F.when(F.col("_enough"), F.col("_days"))).alias("days_to_99_percent"))


QUARANTINE_REASONS = ["null_value", "not_json", "no_ride_id", "bad_field", "missing_field"]


def quarantine_reason(rides_raw: DataFrame) -> DataFrame:
    """Each message of ``rides_raw`` (envelope plus ``rides`` text) with its first failed check, or NULL.

    Works on a batch or a stream: it is a projection. The checks compare key
    lists instead of testing 43 fields one by one: the fields holding a
    non-null raw value, the fields whose typed value survived (``to_json``
    leaves NULLs out) and the fields present at all.
    """
    text = F.col("rides")
    names = F.array(*[F.lit(n) for n in RIDE_COLUMNS])
    parsed = rides_raw.select(
        "partition", "offset", "rides", F.col("value").isNull().alias("_no_value"),
        F.is_valid_utf8(F.col("value").cast("string")).alias("_utf8"),
        object_keys(text).alias("_keys"),
        parse_json_object(text, DELIVERED_SCHEMA).alias("_typed"),
        F.from_json(text, T.MapType(T.StringType(), T.StringType())).alias("_raw"))
    typed = F.col("_typed").withField("booking_timestamp", to_event_time(F.col("_typed.booking_timestamp")))
    with_keys = parsed.select(
        "partition", "offset", "rides", "_no_value", "_utf8", "_keys", F.col("_typed").isNotNull().alias("_object"),
        F.col("_typed.ride_id").alias("_ride_id"),
        F.json_object_keys(F.to_json(typed)).alias("_converted"),
        F.map_keys(F.map_filter(F.col("_raw"), lambda k, v: v.isNotNull())).alias("_filled"))
    filled = F.array_intersect(F.col("_filled"), names)
    keys = F.col("_keys")
    reason = (F.when(F.col("_no_value"), F.lit("null_value"))
              .when(~F.col("_utf8") | ~F.col("_object"), F.lit("not_json"))
              .when(F.col("_ride_id").isNull() | (F.trim(F.col("_ride_id")) == ""), F.lit("no_ride_id"))
              .when(F.size(F.array_except(filled, F.coalesce(F.col("_converted"), F.array()))) > 0, F.lit("bad_field"))
              .when(F.size(F.array_except(names, keys)) > 0, F.lit("missing_field")))
    return with_keys.select("partition", "offset", reason.alias("reason"), "rides")


def failed_messages(rides_raw: DataFrame) -> DataFrame:
    """Only the messages that fail a check, with the first reason.

    The reasons are unnested rather than filtered: Spark would move a filter below the parsing and parse once more for it.
    """
    reasons = F.array_compact(F.array("reason"))
    return quarantine_reason(rides_raw).select("partition", "offset", F.explode(reasons).alias("reason"), "rides")

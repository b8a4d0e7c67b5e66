"""The ride record and the tables derived from it.

A ride is a flat record of 43 fields. Bronze holds it as delivered (JSON text
on the topic, inferred columns for bulk files); silver stages it with the
types below, where ``booking_timestamp`` is an instant and ``rating`` a whole
number.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType()

# The 43 staged ride fields, in order, with their staged types.
RIDE_FIELDS: list[tuple[str, T.DataType]] = [
    ("ride_id", S), ("confirmation_number", S), ("passenger_id", S), ("driver_id", S),
    ("vehicle_id", S), ("pickup_location_id", S), ("dropoff_location_id", S),
    ("vehicle_type_id", L), ("vehicle_make_id", L), ("payment_method_id", L),
    ("ride_status_id", L), ("pickup_city_id", L), ("dropoff_city_id", L),
    ("cancellation_reason_id", L),
    ("passenger_name", S), ("passenger_email", S), ("passenger_phone", S), ("driver_name", S),
    ("driver_rating", D), ("driver_phone", S), ("driver_license", S), ("vehicle_model", S),
    ("vehicle_color", S), ("license_plate", S), ("pickup_address", S),
    ("pickup_latitude", D), ("pickup_longitude", D), ("dropoff_address", S),
    ("dropoff_latitude", D), ("dropoff_longitude", D), ("distance_miles", D),
    ("duration_minutes", L), ("booking_timestamp", TS), ("pickup_timestamp", S),
    ("dropoff_timestamp", S), ("base_fare", D), ("distance_fare", D), ("time_fare", D),
    ("surge_multiplier", D), ("subtotal", D), ("tip_amount", D), ("total_fare", D),
    ("rating", L),
]

RIDE_COLUMNS: list[str] = [name for name, _ in RIDE_FIELDS]

STAGED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RIDE_FIELDS])

# As delivered: the booking time is text and the rating may be fractional.
_DELIVERED_TYPES = {"booking_timestamp": S, "rating": D}

DELIVERED_SCHEMA = T.StructType(
    [T.StructField(n, _DELIVERED_TYPES.get(n, t), True) for n, t in RIDE_FIELDS]
)

# The broker connector's envelope, in its column order.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", S, True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", L, True),
    T.StructField("timestamp", TS, True),
    T.StructField("timestampType", T.IntegerType(), True),
])

RIDES_RAW_SCHEMA = T.StructType(ENVELOPE_SCHEMA.fields + [T.StructField("rides", S, True)])

# Columns the six lookups add to a staged ride in the one big table, in order.
OBT_LOOKUP_COLUMNS: list[str] = [
    "vehicle_make",
    "vehicle_type", "description", "base_rate", "per_mile", "per_minute",
    "ride_status",
    "payment_method", "is_card", "requires_auth",
    "pickup_city", "state", "region", "city_updated_at",
    "cancellation_reason",
]

OBT_COLUMNS: list[str] = RIDE_COLUMNS + OBT_LOOKUP_COLUMNS

LOOKUP_TABLES: list[str] = [
    "map_vehicle_makes", "map_vehicle_types", "map_ride_statuses",
    "map_payment_methods", "map_cities", "map_cancellation_reasons",
]

"""Gold tables as batch functions of a set of new rows and the table so far.

Each builder takes the rows of one micro-batch (or all rows at once) and what
earlier batches stored, and returns what to store. Streaming wrappers in
``tarmac.streaming.gold`` call them per batch; calling them once on all input
gives the same table.

Type 1 dimensions here keep the first row seen for a key: a stored row is
never updated. Among rows of one batch the first is the earliest booking
(NULLs last), then the smallest ride_id, then the smallest listed columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.time import to_event_time
from tarmac.operators.conform import entity_view
from tarmac.operators.dedup import first_per_key, last_per_key, null_safe_anti_join
from tarmac.operators.sequence import with_next, with_previous


@dataclass(frozen=True)
class FirstSeenSpec:
    """A table with one row per key, from the key's first row; later rows never change it."""

    name: str
    keys: tuple[str, ...]
    columns: tuple[str, ...]          # all output columns, keys included, in order
    order: tuple[str, ...]            # ordering that picks the first row
    skip_null: tuple[str, ...] = ()   # key columns whose NULL rows are left out


def _dim(name: str, key: str, cols: list[str]) -> FirstSeenSpec:
    others = [c for c in cols if c != key]
    return FirstSeenSpec(name, (key,), tuple([key] + others),
                         tuple(["booking_timestamp", "ride_id"] + others), (key,))


DIM_PASSENGER = _dim("dim_passenger", "passenger_id", ["passenger_name", "passenger_email", "passenger_phone"])
DIM_DRIVER = _dim("dim_driver", "driver_id", ["driver_name", "driver_rating", "driver_phone", "driver_license"])
DIM_VEHICLE = _dim("dim_vehicle", "vehicle_id", ["vehicle_make_id", "vehicle_type_id", "vehicle_model",
                                                 "vehicle_color", "license_plate", "vehicle_make", "vehicle_type"])
DIM_PAYMENT = _dim("dim_payment", "payment_method_id", ["payment_method", "is_card", "requires_auth"])
_BOOKING_COLS = ["confirmation_number", "dropoff_location_id", "ride_status_id", "dropoff_city_id",
                 "cancellation_reason_id", "dropoff_address", "dropoff_latitude", "dropoff_longitude",
                 "booking_timestamp", "dropoff_timestamp", "pickup_address", "pickup_latitude", "pickup_longitude",
                 "pickup_location_id"]
DIM_BOOKING = FirstSeenSpec("dim_booking", ("ride_id",), tuple(["ride_id"] + _BOOKING_COLS),
                            tuple(["booking_timestamp", "ride_id"] + _BOOKING_COLS), ("ride_id",))

FACT_KEYS = ("ride_id", "pickup_city_id", "payment_method_id", "driver_id", "passenger_id", "vehicle_id")
_FACT_MEASURES = ("distance_miles", "duration_minutes", "base_fare", "distance_fare", "time_fare",
                  "surge_multiplier", "total_fare", "tip_amount", "rating", "base_rate", "per_mile", "per_minute")
FACT_RIDES = FirstSeenSpec("fact", FACT_KEYS, FACT_KEYS + _FACT_MEASURES,
                           ("booking_timestamp",) + FACT_KEYS + _FACT_MEASURES, ("ride_id",))

CITY_VERSION_FEED = FirstSeenSpec(
    "city_version_feed", ("pickup_city_id", "city_updated_at"),
    ("pickup_city_id", "city_updated_at", "pickup_city", "region", "state"),
    ("booking_timestamp", "ride_id", "pickup_city", "region", "state"))

DIMENSIONS = [DIM_PASSENGER, DIM_DRIVER, DIM_VEHICLE, DIM_PAYMENT, DIM_BOOKING]


def first_rows(rows: DataFrame, spec: FirstSeenSpec) -> DataFrame:
    """One row per key of ``rows``: the first by the spec's ordering."""
    for k in spec.skip_null:
        rows = rows.where(F.col(k).isNotNull())
    needed = list(dict.fromkeys(list(spec.columns) + list(spec.order)))
    picked = first_per_key(entity_view(rows, needed), list(spec.keys), list(spec.order))
    return picked.select(*spec.columns)


def new_first_rows(rows: DataFrame, stored: DataFrame, spec: FirstSeenSpec) -> DataFrame:
    """First rows of keys not stored yet (keys compare null-safely)."""
    return null_safe_anti_join(first_rows(rows, spec), stored, list(spec.keys))


# --- type 2 history of pickup cities -------------------------------------------

LOCATION_COLUMNS = ["pickup_city_id", "pickup_city", "city_updated_at", "region", "state",
                    "valid_from", "valid_to", "is_current"]


def location_candidates(obt_rows: DataFrame) -> DataFrame:
    """City versions seen on rides, with their instant; unparsable version times are left out."""
    c = (obt_rows.where(F.col("pickup_city_id").isNotNull() & F.col("city_updated_at").isNotNull())
         .select("pickup_city_id", "pickup_city", "city_updated_at", "region", "state",
                 to_event_time(F.col("city_updated_at")).alias("valid_from")))
    return c.where(F.col("valid_from").isNotNull())


def location_history(candidates: DataFrame) -> DataFrame:
    """One row per (city, valid_from); each version closes at the next one's start."""
    v = first_per_key(candidates.select("pickup_city_id", "valid_from", "city_updated_at", "pickup_city",
                                        "region", "state"),
                      ["pickup_city_id", "valid_from"], ["city_updated_at", "pickup_city", "region", "state"])
    w = Window.partitionBy("pickup_city_id").orderBy("valid_from")
    v = v.withColumn("valid_to", F.lead("valid_from").over(w))
    return v.withColumn("is_current", F.col("valid_to").isNull()).select(*LOCATION_COLUMNS)


def merge_location(stored: DataFrame, obt_rows: DataFrame) -> DataFrame:
    """The history after new rides: late versions are spliced in, their predecessor closed."""
    old = stored.select("pickup_city_id", "pickup_city", "city_updated_at", "region", "state", "valid_from")
    return location_history(old.unionByName(location_candidates(obt_rows)))


# --- latest-wins upserts (type 1 with updates) ---------------------------------

PASSENGER_LATEST_COLUMNS = ["passenger_id", "passenger_name", "passenger_email", "passenger_phone",
                            "last_booked_at"]


def passenger_changes(staged_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): rows need a passenger_id and a booking time."""
    ok = F.col("passenger_id").isNotNull() & F.col("booking_timestamp").isNotNull()
    return staged_rows.where(ok), staged_rows.where(~ok)


def merge_passenger_latest(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Latest booking wins; equal times go to the greatest ride_id, then name, e-mail, phone.

    The stored table keeps the winning ride_id (``_ride_id``) so that the
    tie-break holds across batches.
    """
    new = accepted.select("passenger_id", "passenger_name", "passenger_email", "passenger_phone",
                          F.col("booking_timestamp").alias("last_booked_at"), F.col("ride_id").alias("_ride_id"))
    both = stored.select(*new.columns).unionByName(new)
    return last_per_key(both, ["passenger_id"],
                        ["last_booked_at", "_ride_id", "passenger_name", "passenger_email", "passenger_phone"])


DRIVER_LATEST_COLUMNS = ["driver_id", "driver_name", "driver_rating", "driver_phone", "driver_license",
                         "last_ride_at", "rides"]


def driver_changes(staged_rows: DataFrame) -> DataFrame:
    return staged_rows.where(F.col("driver_id").isNotNull() & F.col("booking_timestamp").isNotNull())


def driver_ride_pairs(accepted: DataFrame) -> DataFrame:
    return accepted.where(F.col("ride_id").isNotNull()).select("driver_id", "ride_id").distinct()


def merge_driver_latest(stored: DataFrame, accepted: DataFrame, pairs: DataFrame) -> DataFrame:
    """Latest ride wins (then greatest ride_id, then driver_rating, NULL smallest).

    ``pairs`` holds every distinct (driver_id, ride_id) accepted so far, so
    ``rides`` is exact however rides are batched or replayed.
    """
    new = accepted.select("driver_id", "driver_name", "driver_rating", "driver_phone", "driver_license",
                          F.col("booking_timestamp").alias("last_ride_at"), F.col("ride_id").alias("_ride_id"))
    old = stored.select(*new.columns)
    latest = last_per_key(old.unionByName(new), ["driver_id"],
                          ["last_ride_at", "_ride_id", "driver_rating"])
    counts = pairs.groupBy("driver_id").agg(F.count(F.lit(1)).alias("rides"))
    return latest.join(counts, "driver_id", "left").withColumn("rides", F.coalesce("rides", F.lit(0)).cast("long"))


# --- type 2 history of passenger contact details -------------------------------

CONTACT_COLUMNS = ["passenger_id", "passenger_name", "passenger_email", "passenger_phone",
                   "valid_from", "valid_to", "is_current"]
CONTACT_CHANGE_COLUMNS = ["passenger_id", "booking_timestamp", "ride_id", "passenger_name", "passenger_email",
                          "passenger_phone"]


def contact_history(changes: DataFrame) -> DataFrame:
    """Versions of (name, e-mail, phone) per passenger, ordered by booking time.

    Rows sharing a time are represented by the greatest ride_id. A version
    starts at the first row and wherever the details differ from the row
    before (NULL equal to NULL); it ends where the next version starts. The
    neighbour lookups are split by booking day, so a passenger with a large
    share of all rides is not handled by one task.
    """
    rep = last_per_key(changes.select(*CONTACT_CHANGE_COLUMNS), ["passenger_id", "booking_timestamp"],
                       ["ride_id", "passenger_name", "passenger_email", "passenger_phone"])
    rep = rep.withColumn("_d", F.struct("passenger_name", "passenger_email", "passenger_phone"))
    rep = with_previous(rep, "passenger_id", "booking_timestamp", "_d", "_prev")
    starts = rep.where(F.col("_prev").isNull() | ~F.col("_d").eqNullSafe(F.col("_prev")))
    starts = with_next(starts.withColumn("_from", F.col("booking_timestamp")), "passenger_id",
                       "booking_timestamp", "_from", "valid_to")
    return starts.select("passenger_id", "passenger_name", "passenger_email", "passenger_phone",
                         F.col("booking_timestamp").alias("valid_from"), "valid_to",
                         F.col("valid_to").isNull().alias("is_current"))


def merge_contact_history(stored: DataFrame, log: DataFrame, accepted: DataFrame) -> DataFrame:
    """History after new changes, which are spliced in where they belong; untouched passengers keep their versions.

    ``log`` holds the changes accepted by earlier batches. Of a touched passenger only those from the first new change up
    to the first stored version after the last one are read again: a stored version's start stands for all its changes, as
    they hold the same details. The log's files of earlier bookings are skipped.
    """
    new = accepted.select(*CONTACT_CHANGE_COLUMNS)
    spans = new.groupBy("passenger_id").agg(F.min("booking_timestamp").alias("first"), F.max("booking_timestamp").alias("last"))
    later = F.min(F.when(F.col("valid_from") > F.col("last"), F.col("valid_from")))
    spans = (spans.join(stored.select("passenger_id", "valid_from"), "passenger_id", "left")
             .groupBy("passenger_id", "first").agg(later.alias("resumes")))
    earliest = new.agg(F.min("booking_timestamp")).first()[0]

    def inside(at: str) -> Column:
        return (F.col(at) >= F.col("first")) & (F.col("resumes").isNull() | (F.col(at) < F.col("resumes")))

    reopened = log.where(F.col("booking_timestamp") >= F.lit(earliest)).join(spans, "passenger_id").where(inside("booking_timestamp"))
    standing = stored.join(spans, "passenger_id").where(~inside("valid_from")).select(
        "passenger_id", F.col("valid_from").alias("booking_timestamp"), F.lit(None).cast("string").alias("ride_id"),
        "passenger_name", "passenger_email", "passenger_phone")
    recomputed = contact_history(standing.unionByName(reopened.select(*CONTACT_CHANGE_COLUMNS)).unionByName(new))
    kept = stored.join(spans, "passenger_id", "left_anti")
    return kept.select(*CONTACT_COLUMNS).unionByName(recomputed)


# --- hourly bookings from first-seen rides -------------------------------------

HOURLY_COLUMNS = ["window_start", "pickup_city_id", "rides", "completed", "fare_total"]


def hourly_partials(first_seen_rows: DataFrame) -> DataFrame:
    r = first_seen_rows.where(F.col("ride_id").isNotNull() & F.col("booking_timestamp").isNotNull())
    return (r.groupBy(F.date_trunc("hour", "booking_timestamp").alias("window_start"), "pickup_city_id")
            .agg(F.count(F.lit(1)).alias("rides"), F.count_if(F.col("ride_status_id") == 1).alias("completed"),
                 F.sum("total_fare").alias("fare_total")))


def merge_hourly(stored: DataFrame, partials: DataFrame) -> DataFrame:
    both = stored.select(*HOURLY_COLUMNS).unionByName(partials.select(*HOURLY_COLUMNS))
    return (both.groupBy("window_start", "pickup_city_id")
            .agg(F.sum("rides").alias("rides"), F.sum("completed").alias("completed"),
                 F.sum("fare_total").alias("fare_total")))


def schema_of(df: DataFrame, columns: list[str]) -> T.StructType:
    return T.StructType([df.schema[c] for c in columns])

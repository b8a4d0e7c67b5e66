"""Micro-batch writers for the gold and keyed silver tables.

Each writer is a ``foreachBatch`` step: given a batch of new input rows and
its batch id, it reads what earlier batches committed, computes this batch's
output with the batch functions of ``tarmac.plans.gold`` and commits it under
the batch id. A replayed batch id recomputes the same output; an empty batch
commits nothing new.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.plans import gold
from tarmac.schema import OBT_COLUMNS, RIDE_COLUMNS, STAGED_SCHEMA
from tarmac.streaming.store import AppendTable, SnapshotTable, no_rows


def _schema(source: T.StructType, columns: list[str] | tuple[str, ...]) -> T.StructType:
    return T.StructType([source[c] for c in columns])


@dataclass
class FirstSeenWriter:
    """Appends the first row of every key not stored yet."""

    table: AppendTable
    spec: gold.FirstSeenSpec

    def __call__(self, batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        stored = self.table.read_keys_before(batch, batch_id)
        if stored is None:
            stored = no_rows(spark, self.table.schema)
        self.table.append(gold.new_first_rows(batch, stored, self.spec), batch_id)
        return self.table.read_batch(spark, batch_id)


@dataclass
class LocationWriter:
    """Type 2 history of pickup cities seen on rides."""

    table: SnapshotTable

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        stored = self.table.read_keys_before(gold.location_candidates(batch), batch_id)
        if stored is not None:
            self.table.replace(gold.merge_location(stored, batch), batch_id)


@dataclass
class PassengerLatestWriter:
    table: SnapshotTable
    rejects: AppendTable

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = gold.passenger_changes(batch)
        stored = self.table.read_keys_before(accepted, batch_id)
        if stored is not None:
            self.table.replace(gold.merge_passenger_latest(stored, accepted), batch_id)
        self.rejects.append(rejected.agg(F.count(F.lit(1)).alias("rejected_rows"))
                            .select(F.lit(batch_id).cast("long").alias("batch_id"), "rejected_rows"), batch_id)


@dataclass
class DriverLatestWriter:
    table: SnapshotTable
    pairs: AppendTable

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        accepted = gold.driver_changes(batch)
        stored = self.table.read_keys_before(accepted, batch_id)
        if stored is None:
            return
        known = self.pairs.read_keys_before(accepted, batch_id)
        fresh = gold.driver_ride_pairs(accepted).join(known, ["driver_id", "ride_id"], "left_anti")
        self.pairs.append(fresh, batch_id)
        drivers = accepted.select("driver_id").distinct()
        all_pairs = known.unionByName(self.pairs.read_batch(spark, batch_id)).join(drivers, "driver_id", "left_semi")
        self.table.replace(gold.merge_driver_latest(stored, accepted, all_pairs), batch_id)


@dataclass
class ContactHistoryWriter:
    table: SnapshotTable
    log: AppendTable

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        accepted, _ = gold.passenger_changes(batch)
        stored = self.table.read_keys_before(accepted, batch_id)
        if stored is None:
            return
        log = self.log.read_keys_before(accepted, batch_id)
        self.log.append(accepted.select(*gold.CONTACT_CHANGE_COLUMNS), batch_id)
        self.table.replace(gold.merge_contact_history(stored, log, accepted), batch_id)


@dataclass
class HourlyWriter:
    table: SnapshotTable

    def __call__(self, new_first_seen: DataFrame, batch_id: int) -> None:
        partials = gold.hourly_partials(new_first_seen)
        stored = self.table.read_keys_before(partials, batch_id)
        if stored is not None:
            self.table.replace(gold.merge_hourly(stored, partials), batch_id)


def obt_schema() -> T.StructType:
    """Schema of the one big table (staged columns, then lookup columns)."""
    lookup_types = {"vehicle_make": T.StringType(), "vehicle_type": T.StringType(),
                    "description": T.StringType(), "base_rate": T.DoubleType(), "per_mile": T.DoubleType(),
                    "per_minute": T.DoubleType(), "ride_status": T.StringType(),
                    "payment_method": T.StringType(), "is_card": T.BooleanType(),
                    "requires_auth": T.BooleanType(), "pickup_city": T.StringType(), "state": T.StringType(),
                    "region": T.StringType(), "city_updated_at": T.StringType(),
                    "cancellation_reason": T.StringType()}
    fields = list(STAGED_SCHEMA.fields) + [T.StructField(c, lookup_types[c], True)
                                           for c in OBT_COLUMNS[len(RIDE_COLUMNS):]]
    return T.StructType(fields)


OBT_SCHEMA = obt_schema()

LOCATION_SCHEMA = T.StructType([OBT_SCHEMA["pickup_city_id"], OBT_SCHEMA["pickup_city"],
                                OBT_SCHEMA["city_updated_at"], OBT_SCHEMA["region"], OBT_SCHEMA["state"],
                                T.StructField("valid_from", T.TimestampType(), True),
                                T.StructField("valid_to", T.TimestampType(), True),
                                T.StructField("is_current", T.BooleanType(), True)])


def first_seen_schema(spec: gold.FirstSeenSpec) -> T.StructType:
    return _schema(OBT_SCHEMA, spec.columns)


PASSENGER_LATEST_SCHEMA = T.StructType(
    [STAGED_SCHEMA[c] for c in ["passenger_id", "passenger_name", "passenger_email", "passenger_phone"]]
    + [T.StructField("last_booked_at", T.TimestampType(), True), T.StructField("_ride_id", T.StringType(), True)])
REJECTS_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType(), True),
                               T.StructField("rejected_rows", T.LongType(), True)])
DRIVER_LATEST_SCHEMA = T.StructType(
    [STAGED_SCHEMA[c] for c in ["driver_id", "driver_name", "driver_rating", "driver_phone", "driver_license"]]
    + [T.StructField("last_ride_at", T.TimestampType(), True), T.StructField("_ride_id", T.StringType(), True),
       T.StructField("rides", T.LongType(), True)])
DRIVER_PAIRS_SCHEMA = _schema(STAGED_SCHEMA, ["driver_id", "ride_id"])
CONTACT_SCHEMA = T.StructType(
    [STAGED_SCHEMA[c] for c in ["passenger_id", "passenger_name", "passenger_email", "passenger_phone"]]
    + [T.StructField("valid_from", T.TimestampType(), True), T.StructField("valid_to", T.TimestampType(), True),
       T.StructField("is_current", T.BooleanType(), True)])
CONTACT_LOG_SCHEMA = _schema(STAGED_SCHEMA, gold.CONTACT_CHANGE_COLUMNS)
HOURLY_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType(), True), STAGED_SCHEMA["pickup_city_id"],
                              T.StructField("rides", T.LongType(), True),
                              T.StructField("completed", T.LongType(), True),
                              T.StructField("fare_total", T.DoubleType(), True)])
FIRST_SEEN_RIDES = gold.FirstSeenSpec("first_seen_rides", ("ride_id",), tuple(RIDE_COLUMNS),
                                      ("booking_timestamp",) + tuple(RIDE_COLUMNS))

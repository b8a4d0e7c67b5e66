"""The one big table (OBT): staged rides enriched with the six lookups.

The join list is configuration: the base table first, then one entry per
lookup with its join keys, the columns it adds (with their new names) and an
optional predicate. Predicates are ANDed and applied after all joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.time import to_event_time
from tarmac.operators.asof import asof_join
from tarmac.operators.broadcast import bounded_broadcast
from tarmac.operators.dedup import first_per_key, last_per_key
from tarmac.operators.enrich import Lookup, denormalize, encode
from tarmac.plans import inputs
from tarmac.schema import OBT_COLUMNS

# The shipped configuration: base table, then the lookups in join order.
OBT_CONFIG: list[dict] = [
    {"table": "stg_rides", "select": {}, "on": {}, "where": ""},
    {"table": "map_vehicle_makes", "select": {"vehicle_make": "vehicle_make"},
     "on": {"vehicle_make_id": "vehicle_make_id"}, "where": ""},
    {"table": "map_vehicle_types",
     "select": {"vehicle_type": "vehicle_type", "description": "description", "base_rate": "base_rate",
                "per_mile": "per_mile", "per_minute": "per_minute"},
     "on": {"vehicle_type_id": "vehicle_type_id"}, "where": ""},
    {"table": "map_ride_statuses", "select": {"ride_status": "ride_status"},
     "on": {"ride_status_id": "ride_status_id"}, "where": ""},
    {"table": "map_payment_methods",
     "select": {"payment_method": "payment_method", "is_card": "is_card", "requires_auth": "requires_auth"},
     "on": {"payment_method_id": "payment_method_id"}, "where": ""},
    {"table": "map_cities",
     "select": {"pickup_city": "city", "state": "state", "region": "region", "city_updated_at": "updated_at"},
     "on": {"pickup_city_id": "city_id"}, "where": ""},
    {"table": "map_cancellation_reasons", "select": {"cancellation_reason": "cancellation_reason"},
     "on": {"cancellation_reason_id": "cancellation_reason_id"}, "where": ""},
]


def lookups_from_config(config: list[dict]) -> tuple[str, list[Lookup], list[str | None]]:
    """Split a configuration into its base table, lookup specs and predicates (base first)."""
    base, rest = config[0], config[1:]
    specs = [Lookup(table=e["table"], on=tuple(e["on"].items()), columns=tuple(e["select"].items()),
                    where=e.get("where") or None) for e in rest]
    return base["table"], specs, [base.get("where") or None] + [s.where for s in specs]


def build_obt(rides: DataFrame, tables: dict[str, DataFrame], config: list[dict] | None = None) -> DataFrame:
    """Enrich ``rides`` (batch or stream) by the configuration; the 58 OBT columns in order."""
    _, specs, where = lookups_from_config(config or OBT_CONFIG)
    out = denormalize(rides, specs, tables, where)
    added = [c for s in specs for c, _ in s.columns]
    return out.select(*rides.columns, *added)


def silver_obt_from_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """The OBT in batch from the shipped configuration."""
    return build_obt(inputs.staged_table(spark, data_dir), inputs.lookups(spark, data_dir)).select(*OBT_COLUMNS)


def current_cities(cities: DataFrame) -> DataFrame:
    """One row per city_id: the latest version by the instant of ``updated_at``.

    Unparsable or NULL times lose to any that parses; equal instants go to the
    greatest ``updated_at`` text, then city, state, region (NULL smallest).
    """
    ranked = cities.withColumn("_at", to_event_time(F.col("updated_at")))
    latest = last_per_key(ranked.select("city_id", "_at", "updated_at", "city", "state", "region"),
                          ["city_id"], ["_at", "updated_at", "city", "state", "region"])
    return latest.select("city_id", "city", "state", "region", "updated_at")


def current_city_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_cities(inputs.lookups(spark, data_dir)["map_cities"])


def silver_obt_latest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The OBT with each ride joined to its pickup city's latest version only."""
    tables = inputs.lookups(spark, data_dir)
    tables["map_cities"] = current_cities(tables["map_cities"])
    return build_obt(inputs.staged_table(spark, data_dir), tables).select(*OBT_COLUMNS)


def city_versions(cities: DataFrame) -> DataFrame:
    """One row per (city_id, instant of updated_at); ties go to the smallest city, region, state."""
    v = (cities.withColumn("valid_from", to_event_time(F.col("updated_at")))
         .where(F.col("valid_from").isNotNull()))
    return first_per_key(v.select("city_id", "valid_from", "city", "region", "state", "updated_at"),
                         ["city_id", "valid_from"], ["city", "region", "state", "updated_at"])


def ride_city_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged ride (non-NULL ride_id) with the pickup-city version valid at its booking."""
    rides = (inputs.staged_table(spark, data_dir).where(F.col("ride_id").isNotNull())
             .select("ride_id", "booking_timestamp", "pickup_city_id"))
    versions = city_versions(inputs.lookups(spark, data_dir)["map_cities"])
    out = asof_join(rides, versions, "pickup_city_id", "city_id", "booking_timestamp", "valid_from",
                    ["city", "region", "updated_at"])
    return out.select("ride_id", "booking_timestamp", "pickup_city_id", F.col("city").alias("pickup_city"),
                      "region", F.col("updated_at").alias("city_updated_at"))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup labels on OBT rows mapped back to their ids (smallest id per label)."""
    tables = inputs.lookups(spark, data_dir)
    obt = build_obt(inputs.staged_table(spark, data_dir), tables).select(
        "ride_id", "vehicle_make", "vehicle_type", "payment_method", "ride_status", "pickup_city",
        "cancellation_reason")
    pairs = [
        ("vehicle_make", "map_vehicle_makes", "vehicle_make", "vehicle_make_id", False),
        ("vehicle_type", "map_vehicle_types", "vehicle_type", "vehicle_type_id", False),
        ("payment_method", "map_payment_methods", "payment_method", "payment_method_id", False),
        ("ride_status", "map_ride_statuses", "ride_status", "ride_status_id", False),
        ("pickup_city", "map_cities", "city", "city_id", False),
        ("cancellation_reason", "map_cancellation_reasons", "cancellation_reason", "cancellation_reason_id", True),
    ]
    out = obt
    for label, table, label_col, id_col, null_safe in pairs:
        target = "pickup_city_id" if table == "map_cities" else id_col
        out = encode(out, tables[table], label, label_col, id_col, target, null_safe=null_safe)
    return out.select("ride_id", "vehicle_make_id", "vehicle_type_id", "payment_method_id", "ride_status_id",
                      "pickup_city_id", "cancellation_reason_id")


def city_version_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup city id: staged rides, OBT rows, and how many lookup rows each ride meets.

    Append-only lookups repeat a ride once per matching lookup row; this shows
    by how much, before anything downstream counts rides from the OBT.
    """
    cities = inputs.lookups(spark, data_dir)["map_cities"]
    per_city = cities.groupBy(F.col("city_id").alias("_c")).agg(F.count(F.lit(1)).alias("lookup_rows"))
    staged = inputs.staged_table(spark, data_dir)
    rides = staged.groupBy("pickup_city_id").agg(F.count(F.lit(1)).alias("staged_rows"))
    j = rides.join(bounded_broadcast(per_city), rides["pickup_city_id"] == F.col("_c"), "left")
    fan = F.coalesce(F.col("lookup_rows"), F.lit(1))
    return j.select("pickup_city_id", "staged_rows", (F.col("staged_rows") * fan).alias("obt_rows"),
                    F.coalesce(F.col("lookup_rows"), F.lit(0)).cast("long").alias("lookup_rows"))

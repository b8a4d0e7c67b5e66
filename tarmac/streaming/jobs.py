"""Jobs over the stored pipeline tables of one data folder.

The data folder holds the bronze tables as they landed: the topic export
``ride_messages``, the bulk rides ``backfill_rides`` and the six lookups. The
first job asked for a folder runs the whole refresh into a new workspace under
the session's shared folder; later jobs of the same application read the
tables of that run. ``medallion_refresh`` runs the refresh again, which
processes only what is new.
"""

from __future__ import annotations

import os
import threading
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.broadcast import bounded_broadcast
from tarmac.plans import gold as G
from tarmac.schema import ENVELOPE_SCHEMA, RIDE_COLUMNS, RIDES_RAW_SCHEMA, STAGED_SCHEMA
from tarmac.sinks.topic import TopicSink, publish
from tarmac.session import new_workspace, pin_utc
from tarmac.sources import fs
from tarmac.sources.messages import MessageSource
from tarmac.sources.tables import read_table, table_path
from tarmac.streaming.pipeline import PipelineConfig, PipelineRun, run_pipeline, table_counts

_RUNS: dict[tuple[str, str], PipelineRun] = {}
_TAKEN: dict[tuple[str, str], tuple] = {}
_LOCK = threading.Lock()


def config_for(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> PipelineConfig:
    """Pipeline configuration over the bronze tables of ``data_dir``."""
    d = data_dir.rstrip("/")
    spread_to = spark.sparkContext.defaultParallelism
    source = MessageSource(format="parquet", path=table_path(d, "ride_messages"), min_partitions=spread_to)
    # one key bucket per task slot: a batch touching every bucket rewrites them in one wave of tasks
    return PipelineConfig(warehouse=warehouse or new_workspace(spark, "warehouse"), messages=source,
                          bulk_dir=d, bulk_table="backfill_rides", lookups_dir=d, buckets=spread_to)


def pipeline_for(spark: SparkSession, data_dir: str) -> PipelineRun:
    """The refreshed tables for ``data_dir`` in this application, refreshed on first use and when files changed."""
    pin_utc(spark)
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir))
    with _LOCK:
        files = fs.ride_files(data_dir)
        if _TAKEN.get(key) != files:
            config = _RUNS[key].config if key in _RUNS else config_for(spark, data_dir)
            _RUNS[key] = run_pipeline(spark, config)
            _TAKEN[key] = files
        return _RUNS[key]


def medallion_refresh(spark: SparkSession, data_dir: str, full_refresh: bool = False) -> DataFrame:
    """Run the refresh and report every table's row count.

    It takes only new input when it ran before; ``full_refresh`` rebuilds every table from all input.
    """
    pin_utc(spark)
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir))
    with _LOCK:
        previous = _RUNS.get(key)
        config = previous.config if previous else config_for(spark, data_dir)
        files = fs.ride_files(data_dir)
        run = run_pipeline(spark, replace(config, full_refresh=full_refresh))
        _RUNS[key], _TAKEN[key] = replace(run, config=config), files
    return table_counts(spark, run)


def ingest_ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [f.name for f in RIDES_RAW_SCHEMA.fields]
    return pipeline_for(spark, data_dir).rides_raw(spark).select(*cols)


def stage_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline_for(spark, data_dir).stg_rides(spark)


def silver_obt(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline_for(spark, data_dir).silver_obt(spark)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = T.StructType([ENVELOPE_SCHEMA["partition"], ENVELOPE_SCHEMA["offset"],
                           T.StructField("reason", T.StringType(), True), T.StructField("rides", T.StringType(), True)])
    return pipeline_for(spark, data_dir).read_file_table(spark, "bronze", "rides_quarantine", schema)


def first_seen_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline_for(spark, data_dir).tables.first_seen.read(spark).select(*RIDE_COLUMNS)


def hourly_bookings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline_for(spark, data_dir).tables.hourly.read(spark).select(*G.HOURLY_COLUMNS)


def passenger_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline_for(spark, data_dir).tables.passenger_latest.read(spark).select(*G.PASSENGER_LATEST_COLUMNS)


def driver_latest_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline_for(spark, data_dir).tables.driver_latest.read(spark).select(*G.DRIVER_LATEST_COLUMNS)


def passenger_contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline_for(spark, data_dir).tables.contact_history.read(spark).select(*G.CONTACT_COLUMNS)


def city_version_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline_for(spark, data_dir).tables.city_feed.read(spark)


def _dim(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return pipeline_for(spark, data_dir).tables.dims[name].read(spark)


def dim_passenger(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dim(spark, data_dir, "dim_passenger")


def dim_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dim(spark, data_dir, "dim_driver")


def dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dim(spark, data_dir, "dim_vehicle")


def dim_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dim(spark, data_dir, "dim_payment")


def dim_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dim(spark, data_dir, "dim_booking")


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline_for(spark, data_dir).tables.dim_location.read(spark).select(*G.LOCATION_COLUMNS)


def fact_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline_for(spark, data_dir).tables.fact.read(spark)


def bounded_state_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    run = pipeline_for(spark, data_dir)
    return run.read_file_table(spark, "silver", "rides_bounded_dedup", STAGED_SCHEMA).select(*RIDE_COLUMNS)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row counts of bronze rides_raw, silver stg_rides and gold fact."""
    run = pipeline_for(spark, data_dir)
    parts = [(name, df) for name, df in [("rides_raw", run.rides_raw(spark)), ("stg_rides", run.stg_rides(spark)),
                                         ("fact", run.tables.fact.read(spark))]]
    out = None
    for name, df in parts:
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


def fact_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row with its dimensions' attributes; missing matches give NULLs.

    Dimensions grow with the rides (every passenger, driver and vehicle), so
    they are joined by shuffle, not broadcast; the current city versions are
    few and broadcast after a size check.
    """
    run = pipeline_for(spark, data_dir)
    t = run.tables
    fact = t.fact.read(spark)
    pas = t.dims["dim_passenger"].read(spark).select(F.col("passenger_id").alias("_p"), "passenger_name")
    drv = t.dims["dim_driver"].read(spark).select(F.col("driver_id").alias("_d"), "driver_name")
    veh = t.dims["dim_vehicle"].read(spark).select(F.col("vehicle_id").alias("_v"), "vehicle_make")
    pay = bounded_broadcast(t.dims["dim_payment"].read(spark).select(F.col("payment_method_id").alias("_pm"),
                                                                      "payment_method"))
    bok = t.dims["dim_booking"].read(spark).select(F.col("ride_id").alias("_r"), "booking_timestamp")
    loc = bounded_broadcast(t.dim_location.read(spark).where(F.col("is_current"))
                            .select(F.col("pickup_city_id").alias("_c"), "pickup_city", "region"))
    out = (fact.join(pas, fact["passenger_id"] == pas["_p"], "left")
           .join(drv, fact["driver_id"] == drv["_d"], "left")
           .join(veh, fact["vehicle_id"] == veh["_v"], "left")
           .join(pay, fact["payment_method_id"] == pay["_pm"], "left")
           .join(bok, fact["ride_id"] == bok["_r"], "left")
           .join(loc, fact["pickup_city_id"] == loc["_c"], "left"))
    return out.select(*G.FACT_KEYS, "booking_timestamp", "passenger_name", "driver_name", "vehicle_make",
                      "payment_method", "pickup_city", "region", "total_fare")


# Topic the rides are published to.
RIDE_TOPIC = "ride-booking-events"


def publish_ride_events(spark: SparkSession, data_dir: str, topic: str = RIDE_TOPIC) -> DataFrame:
    """Publish every bulk ride as a message; offline the topic is a folder in the session's workspace.

    Returns the messages as the topic holds them.
    """
    pin_utc(spark)
    path = f"{new_workspace(spark, 'topic')}/{topic}"
    publish(read_table(spark, data_dir, "backfill_rides"), TopicSink(topic=topic, format="parquet", path=path))
    return spark.read.parquet(path).select("key", "value", "topic")

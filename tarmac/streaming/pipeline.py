"""The medallion refresh: landing data through bronze, silver and gold, in order.

One Spark application runs the stages one after the other, each as
``availableNow`` streaming queries awaited before the next starts, so every
stage sees all that the one before committed. A rerun processes only new
input; ``full_refresh`` starts a new generation of tables and checkpoints and
leaves the old one untouched. When landed files were replaced under their own
names, or are gone, the next run starts a generation too, for all tables that
files had a part in; messages stay as they were ingested, checked and parsed.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans import gold as G
from tarmac.schema import LOOKUP_TABLES, RIDE_COLUMNS, RIDES_RAW_SCHEMA, STAGED_SCHEMA
from tarmac.session import pin_utc
from tarmac.sources import fs
from tarmac.sources.landing import BronzeLayout, ingest_dataset, landed_files, read_bronze
from tarmac.sources.messages import MessageSource
from tarmac.sources.tables import read_table, table_path
from tarmac.streaming import erasure, flows
from tarmac.streaming import gold as W
from tarmac.streaming.runner import run_all_available, run_available
from tarmac.streaming.store import AppendTable, SnapshotTable

BOUNDED_DEDUP_DELAY = "2 days"


@dataclass(frozen=True)
class PipelineConfig:
    """Where data comes from and where the pipeline keeps its tables.

    ``bulk_dir``/``bulk_table`` name the bronze bulk rides, ``lookups_dir``
    the folder holding the six bronze lookups. With ``landing_dir`` the bronze
    stage first ingests the landed files of ``landed_datasets`` into the
    generation's own bronze folder, and the later stages read those tables.
    """

    warehouse: str
    messages: MessageSource
    bulk_dir: str | None = None
    lookups_dir: str | None = None
    bulk_table: str = "bulk_rides"
    landing_dir: str | None = None
    landed_datasets: tuple[str, ...] = ("bulk_rides",) + tuple(LOOKUP_TABLES)
    timeout_s: float | None = None
    full_refresh: bool = False
    stages: tuple[str, ...] = ("bronze", "silver", "gold")
    buckets: int = 64


class Tables:
    """The stored tables of one pipeline generation."""

    def __init__(self, layout: flows.Layout, buckets: int = 64) -> None:
        self.layout = layout
        L, n = layout, buckets
        self.first_seen = AppendTable(L.table("silver", "first_seen_rides"), STAGED_SCHEMA, ["ride_id"], n)
        self.hourly = SnapshotTable(L.table("silver", "hourly_bookings"), W.HOURLY_SCHEMA,
                                    ["window_start", "pickup_city_id"], n)
        self.passenger_latest = SnapshotTable(L.table("silver", "passenger_latest"), W.PASSENGER_LATEST_SCHEMA,
                                              ["passenger_id"], n)
        self.passenger_rejects = AppendTable(L.table("silver", "passenger_latest_rejects"), W.REJECTS_SCHEMA)
        self.driver_latest = SnapshotTable(L.table("silver", "driver_latest"), W.DRIVER_LATEST_SCHEMA, ["driver_id"], n)
        self.driver_pairs = AppendTable(L.table("silver", "driver_latest_rides"), W.DRIVER_PAIRS_SCHEMA, ["driver_id"], n)
        self.contact_history = SnapshotTable(L.table("silver", "passenger_contact_history"), W.CONTACT_SCHEMA,
                                             ["passenger_id"], n)
        self.contact_log = AppendTable(L.table("silver", "passenger_contact_changes"), W.CONTACT_LOG_SCHEMA,
                                       ["passenger_id"], n)
        self.dims = {spec.name: AppendTable(L.table("gold", spec.name), W.first_seen_schema(spec), list(spec.keys), n)
                     for spec in G.DIMENSIONS}
        self.fact = AppendTable(L.table("gold", "fact"), W.first_seen_schema(G.FACT_RIDES), list(G.FACT_KEYS), n)
        self.city_feed = AppendTable(L.table("gold", "city_version_feed"), W.first_seen_schema(G.CITY_VERSION_FEED),
                                     list(G.CITY_VERSION_FEED.keys), n)
        self.dim_location = SnapshotTable(L.table("gold", "dim_location"), W.LOCATION_SCHEMA, ["pickup_city_id"], n)


def _input_files(config: PipelineConfig) -> dict[str, list[int]]:
    """Size and time of every file that bulk rides and lookups come from."""
    if config.landing_dir:
        found = [f for dataset in config.landed_datasets for f in landed_files(config.landing_dir, dataset)]
    else:
        paths = [table_path(config.bulk_dir, config.bulk_table)]
        paths += [table_path(config.lookups_dir, name) for name in LOOKUP_TABLES]
        found = [f for path in paths for f in fs.glob_files(path if fs.is_file(path) else f"{path}/*.parquet")]
    return {path: [size, time] for path, size, time in found}


def _open_generation(config: PipelineConfig) -> flows.Layout:
    """The current generation of tables, or the next one if a full refresh is due or known files changed."""
    warehouse = config.warehouse.rstrip("/")
    text = fs.read_text(f"{warehouse}/_generation")
    current, of_messages = ([int(n) for n in text.split()] * 2)[:2] if text else (0, 0)
    taken = json.loads(fs.read_text(f"{warehouse}/generation={current:06d}/_input_files") or "{}")
    files = _input_files(config)
    if config.full_refresh or not text:
        current = of_messages = current + 1
    elif any(files.get(path) != version for path, version in taken.items()):
        current += 1
    root, messages_root = (f"{warehouse}/generation={n:06d}" for n in (current, of_messages))
    fs.write_text(f"{root}/_input_files", json.dumps(files))
    fs.write_text(f"{warehouse}/_generation", f"{current} {of_messages}")
    return flows.Layout(root, messages_root)


@dataclass
class PipelineRun:
    config: PipelineConfig
    layout: flows.Layout
    tables: Tables

    def read_file_table(self, spark: SparkSession, layer: str, name: str, schema) -> DataFrame:
        path = self.layout.table(layer, name)
        if not fs.exists_path(path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path)

    def rides_raw(self, spark: SparkSession) -> DataFrame:
        return self.read_file_table(spark, "bronze", "rides_raw", RIDES_RAW_SCHEMA)

    def stg_rides(self, spark: SparkSession) -> DataFrame:
        parts = [self.read_file_table(spark, "silver", f"stg_rides/{f}", STAGED_SCHEMA) for f in flows.STG_FLOWS]
        return parts[0].unionByName(parts[1]).select(*RIDE_COLUMNS)

    def silver_obt(self, spark: SparkSession) -> DataFrame:
        return self.read_file_table(spark, "silver", "silver_obt", W.OBT_SCHEMA)


def _lookups(spark: SparkSession, lookups_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, lookups_dir, name) for name in LOOKUP_TABLES}


def run_pipeline(spark: SparkSession, config: PipelineConfig) -> PipelineRun:
    """Run the refresh once; returns the run's tables for reading."""
    pin_utc(spark)
    layout = _open_generation(config)
    tables = Tables(layout, config.buckets)
    t = config.timeout_s
    erased = erasure.requests(spark, config.warehouse)
    bronze = f"{layout.root}/bronze"
    bulk_dir, bulk_table, lookups_dir = config.bulk_dir, config.bulk_table, config.lookups_dir
    if config.landing_dir:
        bulk_dir, bulk_table, lookups_dir = bronze, "bulk_rides", bronze
    if "bronze" in config.stages:
        # messages come in many small batches, which leave most of the cluster to the landed files
        with ThreadPoolExecutor(max_workers=1) as beside:
            messages = beside.submit(flows.ingest_messages, spark, config.messages, layout, erased, t)
            if config.landing_dir:
                for dataset in config.landed_datasets:
                    change = partial(erasure.blank_rides, erased=erased if dataset == "bulk_rides" else None)
                    ingest_dataset(spark, config.landing_dir, dataset, BronzeLayout(layout.root), t, change)
            messages.result()
        run_available(flows.quarantine_messages(spark, layout), t)
    if "silver" in config.stages:
        run_all_available((flows.stage_message_flow(spark, layout),
                           flows.stage_bulk_flow(spark, bulk_dir, bulk_table, layout, erased)), t)
        first_seen = W.FirstSeenWriter(tables.first_seen, W.FIRST_SEEN_RIDES)
        hourly = W.HourlyWriter(tables.hourly)
        steps = [
            lambda b, i: hourly(first_seen(b, i), i),
            W.PassengerLatestWriter(tables.passenger_latest, tables.passenger_rejects),
            W.DriverLatestWriter(tables.driver_latest, tables.driver_pairs),
            W.ContactHistoryWriter(tables.contact_history, tables.contact_log),
        ]
        # lookups are read again on every run, after bronze has finished
        run_all_available((flows.foreach_batch_flow(flows.staged_stream(spark, layout), steps, layout, "stg_rides_keyed"),
                           flows.obt_flow(spark, layout, _lookups(spark, lookups_dir)),
                           flows.bounded_dedup_flow(spark, layout, BOUNDED_DEDUP_DELAY)), t)
    if "gold" in config.stages:
        steps = [W.FirstSeenWriter(tables.dims[s.name], s) for s in G.DIMENSIONS]
        steps += [W.FirstSeenWriter(tables.fact, G.FACT_RIDES), W.FirstSeenWriter(tables.city_feed,
                                                                                   G.CITY_VERSION_FEED),
                  W.LocationWriter(tables.dim_location)]
        run_available(flows.foreach_batch_flow(flows.obt_stream(spark, layout), steps, layout, "gold"), t)
    return PipelineRun(config, layout, tables)


def erase_passengers(spark: SparkSession, config: PipelineConfig, passenger_ids: DataFrame) -> PipelineRun:
    """Erase these passengers' personal data from all layers, for good; their rides stay.

    The tables are rebuilt as a new generation without the data. Files of earlier generations and the landed files
    still hold it: delete them once nothing reads them any more.
    """
    erasure.add_requests(passenger_ids, config.warehouse)
    return run_pipeline(spark, replace(config, full_refresh=True))


def stored_tables(spark: SparkSession, run: PipelineRun) -> dict[tuple[str, str], DataFrame]:
    """The tables of the three layers by (layer, table name), with the columns that readers get."""
    tables = {
        ("bronze", "rides_raw"): run.rides_raw(spark),
        ("silver", "stg_rides"): run.stg_rides(spark),
        ("silver", "silver_obt"): run.silver_obt(spark),
        ("gold", "fact"): run.tables.fact.read(spark),
        ("gold", "dim_location"): run.tables.dim_location.read(spark).select(*G.LOCATION_COLUMNS),
    }
    if run.config.landing_dir:
        for name in run.config.landed_datasets:
            landed = read_bronze(spark, BronzeLayout(run.layout.root), name)
            if landed is not None:
                tables["bronze", name] = landed
    return tables | {("gold", name): table.read(spark) for name, table in run.tables.dims.items()}


def _named(rows: DataFrame, layer: str, name: str) -> DataFrame:
    return rows.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "*")


def table_counts(spark: SparkSession, run: PipelineRun) -> DataFrame:
    """One row per table of the three layers with its row count, after the refresh."""
    tables = stored_tables(spark, run).items()
    return reduce(DataFrame.unionByName, [_named(t.agg(F.count("*").alias("row_count")), *at) for at, t in tables])


def table_changes(spark: SparkSession, before: PipelineRun, after: PipelineRun) -> DataFrame:
    """Per table its rows after the second run and how many were removed and added since the first, copies counting each.

    Rows are compared by a 128-bit hash of all columns, NULLs being equal; a column that only one side has is NULL in
    the other.
    """
    old, new = stored_tables(spark, before), stored_tables(spark, after)
    parts = []
    for at, table in new.items():
        rows = old[at].withColumn("_now", F.lit(0)).unionByName(table.withColumn("_now", F.lit(1)), allowMissingColumns=True)
        # NULLs leave a hash unchanged, so their places are hashed as well
        columns = [c for name in sorted(rows.columns) if name != "_now" for c in (F.col(name), F.col(name).isNull())]
        keys = [F.xxhash64(F.lit(i), *columns).alias(f"_hash{i}") for i in (1, 2)]
        counted = rows.groupBy(*keys).agg(F.sum("_now").alias("now"), F.sum(1 - F.col("_now")).alias("before"))
        parts.append(_named(counted.agg(
            F.coalesce(F.sum("now"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.greatest(F.col("before") - F.col("now"), F.lit(0))), F.lit(0)).alias("rows_removed"),
            F.coalesce(F.sum(F.greatest(F.col("now") - F.col("before"), F.lit(0))), F.lit(0)).alias("rows_added"),
        ), *at))
    return reduce(DataFrame.unionByName, parts)

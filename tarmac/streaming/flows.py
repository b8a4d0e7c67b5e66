"""The streaming flows of the pipeline, one function per flow.

Every flow reads a stream, transforms it with the same DataFrame functions as
the batch queries and writes it with a checkpoint, so a restart resumes after
the last committed input. Flows run with ``availableNow``: each run takes what
arrived since the last one and stops.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.operators.conform import union_sources
from tarmac.plans.obt import build_obt
from tarmac.plans.quality import failed_messages
from tarmac.plans.staging import decode_messages, stage_bulk, stage_messages
from tarmac.schema import RIDES_RAW_SCHEMA, STAGED_SCHEMA
from tarmac.sources.messages import MessageSource, read_messages
from tarmac.sources.tables import read_table, read_table_stream
from tarmac.streaming.erasure import blank_messages, blank_rides
from tarmac.streaming.gold import OBT_SCHEMA
from tarmac.streaming.runner import run_available, run_caught_up

# The silver watermark: bookings more than this behind the latest are late.
OBT_WATERMARK = "3 minutes"
STG_FLOWS = ("stream", "bulk")


# What depends on the topic alone: landed files that were replaced leave it as it is.
MESSAGE_TABLES = ("rides_raw", "rides_quarantine", "stg_rides/stream")


@dataclass(frozen=True)
class Layout:
    """Where a pipeline keeps its tables and checkpoints; those of messages may be an earlier generation's."""

    root: str
    messages_root: str | None = None

    def _root_of(self, name: str) -> str:
        return self.messages_root or self.root if name in MESSAGE_TABLES else self.root

    def table(self, layer: str, name: str) -> str:
        return f"{self._root_of(name)}/{layer}/{name}"

    def checkpoint(self, flow: str) -> str:
        return f"{self._root_of(flow.replace('stg_rides_', 'stg_rides/'))}/_checkpoints/{flow}"


def _file_sink(df: DataFrame, path: str, checkpoint: str, name: str, **trigger) -> StreamingQuery:
    return (df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
            .queryName(name).trigger(**trigger or {"availableNow": True}).start(path))


def _batch_sink(df: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str,
                name: str) -> StreamingQuery:
    return (df.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
            .queryName(name).trigger(availableNow=True).start())


def ingest_messages(spark: SparkSession, source: MessageSource, layout: Layout,
                    erased: DataFrame | None = None, timeout_s: float | None = None) -> None:
    """Bronze ``rides_raw``: every message waiting, the envelope unchanged plus the decoded payload.

    Only payloads of ``erased`` passengers change (see ``tarmac.streaming.erasure``).
    """
    checkpoint = layout.checkpoint("rides_raw")
    df = blank_messages(decode_messages(read_messages(spark, source, checkpoint)), erased)
    sink = partial(_file_sink, df, layout.table("bronze", "rides_raw"), checkpoint, "rides_raw")
    if source.format == "kafka":
        run_available(sink(), timeout_s)
    else:
        # availableNow takes all of a source written in Python as one batch
        run_caught_up(sink(processingTime="0 seconds"), timeout_s)


def rides_raw_stream(spark: SparkSession, layout: Layout) -> DataFrame:
    return spark.readStream.schema(RIDES_RAW_SCHEMA).parquet(layout.table("bronze", "rides_raw"))


def quarantine_messages(spark: SparkSession, layout: Layout) -> StreamingQuery:
    """Bronze ``rides_quarantine``: messages that fail a check, with the first reason.

    It reads ``rides_raw`` on its own checkpoint, so staging still sees every message.
    """
    return _file_sink(failed_messages(rides_raw_stream(spark, layout)), layout.table("bronze", "rides_quarantine"),
                      layout.checkpoint("rides_quarantine"), "rides_quarantine")


def stage_message_flow(spark: SparkSession, layout: Layout) -> StreamingQuery:
    """Silver ``stg_rides``, stream flow: parsed messages, in its own folder and checkpoint."""
    df = stage_messages(rides_raw_stream(spark, layout))
    return _file_sink(df, layout.table("silver", "stg_rides/stream"), layout.checkpoint("stg_rides_stream"),
                      "stg_rides_stream")


def stage_bulk_flow(spark: SparkSession, bulk_dir: str, bulk_table: str, layout: Layout,
                    erased: DataFrame | None = None) -> StreamingQuery:
    """Silver ``stg_rides``, bulk flow: bronze bulk rows cast to the staged types, without ``erased`` passengers' data."""
    schema = read_table(spark, bulk_dir, bulk_table).schema
    df = stage_bulk(blank_rides(read_table_stream(spark, bulk_dir, bulk_table, schema), erased))
    return _file_sink(df, layout.table("silver", "stg_rides/bulk"), layout.checkpoint("stg_rides_bulk"),
                      "stg_rides_bulk")


def staged_stream(spark: SparkSession, layout: Layout) -> DataFrame:
    """Both staging flows as one stream (each read through its own commit log)."""
    parts = [spark.readStream.schema(STAGED_SCHEMA).parquet(layout.table("silver", f"stg_rides/{f}"))
             for f in STG_FLOWS]
    return union_sources(*parts)


def obt_flow(spark: SparkSession, layout: Layout, lookups: dict[str, DataFrame]) -> StreamingQuery:
    """Silver ``silver_obt``: newly staged rides joined to the lookups as they are now.

    The watermark is declared on ``booking_timestamp``; a stream-static join
    keeps no state, so no late ride is dropped. Rows already written are never
    enriched again.
    """
    rides = staged_stream(spark, layout).withWatermark("booking_timestamp", OBT_WATERMARK)
    return _file_sink(build_obt(rides, lookups), layout.table("silver", "silver_obt"),
                      layout.checkpoint("silver_obt"), "silver_obt")


def obt_stream(spark: SparkSession, layout: Layout) -> DataFrame:
    return spark.readStream.schema(OBT_SCHEMA).parquet(layout.table("silver", "silver_obt"))


def foreach_batch_flow(df: DataFrame, steps: list[Callable[[DataFrame, int], object]], layout: Layout,
                       name: str, parallel_steps: int = 4) -> StreamingQuery:
    """One query feeding several tables: each micro-batch is handed to every step.

    Spark hands over whole rows, which every use would read again from the
    stored files. So the batch is kept in columns while its steps run, on disk
    where memory is short, and each step reads only its own columns. The steps
    write independent tables, so they run as concurrent Spark
    jobs (up to ``parallel_steps``); the batch counts as done only when every
    step committed, and a failed step fails the batch, which the query then
    retries under the same batch id.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            with ThreadPoolExecutor(max_workers=max(1, min(parallel_steps, len(steps)))) as pool:
                for f in [pool.submit(step, batch, batch_id) for step in steps]:
                    f.result()
        finally:
            batch.unpersist()

    return _batch_sink(df, run, layout.checkpoint(name), name)


def bounded_dedup_flow(spark: SparkSession, layout: Layout, delay: str) -> StreamingQuery:
    """Deduplicate staged rides by ride_id keeping keys only for ``delay`` after they arrive.

    State is bounded by the watermark, at the price of exactness: a ride
    repeated after the delay passes again. The watermark follows the rows'
    arrival, so a ride seen for the first time passes however long ago it was
    booked.
    """
    s = staged_stream(spark, layout).withColumn(
        "_arrived", F.current_timestamp())
    d = s.withWatermark("_arrived", delay).dropDuplicatesWithinWatermark(["ride_id"]).drop("_arrived")
    return _file_sink(d, layout.table("silver", "rides_bounded_dedup"), layout.checkpoint("rides_bounded_dedup"),
                      "rides_bounded_dedup")

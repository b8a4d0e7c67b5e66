"""The ride topic as a stream, from the earliest offset.

With a broker (``format="kafka"``) the connector's options apply: earliest start, failure on lost offsets and at most
``max_per_batch`` messages per micro-batch. Offline the topic is an export, a Parquet file or folder with the connector's
columns, and ``ExportedTopic`` reads it the same way: its position is the next offset of every partition, however the
messages are spread over files.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

from tarmac.schema import ENVELOPE_SCHEMA
from tarmac.sources import fs

# Default cap on messages per micro-batch.
MAX_MESSAGES_PER_BATCH = 10_000
# A task of an export's micro-batch reads no fewer: to find any messages it reads the whole row group that holds them.
MESSAGES_PER_TASK = 2_500


@dataclass(frozen=True)
class MessageSource:
    """A topic: a broker's with ``options``, or an export's at ``path``. ``min_partitions`` tasks read each large micro-batch."""

    format: str = "kafka"
    options: dict = field(default_factory=dict)
    path: str | None = None
    max_per_batch: int = MAX_MESSAGES_PER_BATCH
    min_partitions: int | None = None


class LostOffsetsError(RuntimeError):
    """Messages that the stream has yet to read are no longer in the topic."""


@dataclass
class OffsetRange(InputPartition):
    """The messages of one topic partition from offset ``start`` up to but not including ``end``, in ``files``."""

    partition: int
    start: int
    end: int
    files: list[str]


def next_position(position: dict[str, int], ends: dict[str, int], most: int) -> dict[str, int]:
    """Where a micro-batch of at most ``most`` offsets ends; each partition advances by its share of what is waiting."""
    waiting = {p: max(end - position.get(p, end), 0) for p, end in ends.items()}
    total = sum(waiting.values())
    if total <= most:
        steps = waiting
    else:
        steps = {p: n * most // total for p, n in waiting.items()}
        for p in sorted(waiting, key=waiting.get, reverse=True)[: most - sum(steps.values())]:
            steps[p] += 1
    return position | {p: position.get(p, ends[p]) + steps[p] for p in ends}


class ExportReader(DataSourceStreamReader):
    def __init__(self, schema: T.StructType, options: dict[str, str]):
        self.columns = to_arrow_schema(schema)
        self.most, self.tasks = int(options["maxOffsetsPerTrigger"]), int(options["minPartitions"])
        self.held = [tuple(entry) for entry in json.loads(options["index"])]
        self.ends: dict[str, int] = defaultdict(int)
        self.starts: dict[str, int] = {}
        for _, partition, first, last in self.held:
            self.ends[str(partition)] = max(self.ends[str(partition)], last + 1)
            self.starts[str(partition)] = min(self.starts.get(str(partition), first), first)
        logged = json.loads(options.get("position") or "null")
        self.position = logged or dict(self.starts)

    def initialOffset(self) -> dict:
        return dict(self.starts)

    def latestOffset(self) -> dict:
        # a partition that appeared since is read from its first message
        known = self.starts | self.position
        return next_position(known, self.ends, self.most)

    def partitions(self, start: dict, end: dict) -> list[OffsetRange]:
        self.position = end
        begins = {p: start.get(p, self.starts.get(p, 0)) for p in end}
        size = max(sum(end[p] - begins[p] for p in end) / self.tasks, MESSAGES_PER_TASK)
        ranges = []
        for p in end:
            waiting = end[p] - begins[p]
            step = -(-waiting // max(round(waiting / size), 1)) or 1
            for low in range(begins[p], end[p], step):
                high = min(low + step, end[p])
                files = [f for f, partition, first, last in self.held if str(partition) == p and first < high and last >= low]
                ranges.append(OffsetRange(int(p), low, high, files))
        return ranges

    def read(self, partition: OffsetRange) -> Iterator[pa.RecordBatch]:
        wanted = (pc.field("partition") == partition.partition) & (pc.field("offset") >= partition.start)
        wanted &= pc.field("offset") < partition.end
        seen: set[int] = set()
        for file in partition.files:
            store, path = arrow_fs.FileSystem.from_uri(file)
            rows = pq.read_table(path, filesystem=store, columns=self.columns.names, filters=wanted, partitioning=None)
            # an export can hold a message twice
            new = []
            for offset in rows["offset"].to_pylist():
                new.append(offset not in seen)
                seen.add(offset)
            yield from rows.filter(pa.array(new, pa.bool_())).cast(self.columns).to_batches()
        if len(seen) < partition.end - partition.start:
            missing = next(i for i in range(partition.start, partition.end) if i not in seen)
            raise LostOffsetsError(f"partition {partition.partition} no longer holds offset {missing}")


class ExportedTopic(DataSource):
    """Streaming source over the exported topic that the option ``index`` describes."""

    @classmethod
    def name(cls) -> str:
        return "exported_topic"

    def schema(self) -> T.StructType:
        return ENVELOPE_SCHEMA

    def streamReader(self, schema: T.StructType) -> ExportReader:
        return ExportReader(schema, self.options)


def export_index(spark: SparkSession, path: str, index_path: str) -> list[tuple[str, int, int, int]]:
    """(file, partition, first offset, last offset) for every file of an export; only files not yet in the index are read."""
    root = path.rstrip("/")
    files = [f for f, _, _ in fs.glob_files(root if fs.is_file(root) else f"{root}/*.parquet")]
    known = {tuple(entry) for entry in json.loads(fs.read_text(index_path) or "[]")}
    new = sorted(set(files) - {entry[0] for entry in known})
    held = {entry for entry in known if entry[0] in files}
    if new:
        offsets = spark.read.parquet(*new).groupBy(F.col("_metadata.file_path").alias("file"), "partition")
        held |= {tuple(row) for row in offsets.agg(F.min("offset"), F.max("offset")).collect()}
    if held != known:
        fs.write_text(index_path, json.dumps(sorted(held)))
    return sorted(held)


def logged_position(checkpoint: str) -> str | None:
    """The offsets, as JSON, at which the last micro-batch that a checkpoint knows ends; None before the first."""
    batches = [f for f, _, _ in fs.glob_files(f"{checkpoint}/offsets/[0-9]*")]
    if not batches:
        return None
    return fs.read_text(max(batches, key=lambda f: int(f.rsplit("/", 1)[1]))).splitlines()[2]


def read_messages(spark: SparkSession, source: MessageSource, checkpoint: str) -> DataFrame:
    """A streaming DataFrame of the topic's envelope rows, for a query that keeps its state in ``checkpoint``."""
    if source.format == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("startingOffsets", "earliest")
                  .option("failOnDataLoss", "true")
                  .option("maxOffsetsPerTrigger", source.max_per_batch))
        if source.min_partitions:
            reader = reader.option("minPartitions", source.min_partitions)
        return reader.options(**source.options).load()
    spark.dataSource.register(ExportedTopic)
    index = export_index(spark, source.path, f"{checkpoint}-index.json")
    return (spark.readStream.format(ExportedTopic.name())
            .option("index", json.dumps(index))
            .option("position", logged_position(checkpoint) or "")
            .option("maxOffsetsPerTrigger", source.max_per_batch)
            .option("minPartitions", source.min_partitions or 1).load())

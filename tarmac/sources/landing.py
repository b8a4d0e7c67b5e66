"""The landing folder: JSON files delivered by an outside copy job, ingested incrementally.

All datasets land in one shared folder as multi-line JSON arrays named after
their dataset (``bulk_rides*.json``, ``map_cities*.json``). Each dataset is
ingested by its own file stream, which matches only its own names, reads each
file once (its checkpoint remembers the files taken) and appends one row per
array element to the dataset's bronze table.

Schemas are inferred, stored per dataset and reused: a later run infers only
the files that arrived since the stored schema was taken, adds new fields as
nullable columns, in nested objects too, and fails on a field whose type
changed.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.sources import fs
from tarmac.sources.json_arrays import range_states, read_objects
from tarmac.sources.tables import ANY_AGE
from tarmac.streaming.runner import run_available


class SchemaConflictError(ValueError):
    """A landed field's inferred type differs from the stored one."""


def dataset_glob(dataset: str) -> str:
    return f"{dataset}*.json"


def landed_files(landing_dir: str, dataset: str) -> list[tuple[str, int, int]]:
    """(path, size, modification ms) of the dataset's landed files."""
    return fs.glob_files(f"{landing_dir.rstrip('/')}/{dataset_glob(dataset)}")


def infer_schema(objects: DataFrame, with_values: bool = False) -> T.StructType:
    """Spark's JSON inference over landed objects, given as text.

    Integral numbers become bigint, other numbers double, true/false boolean,
    text string, a field null everywhere string (``with_values`` leaves it
    out). Fields come sorted by name, at every depth.
    """
    # the JSON reader takes texts that are no files only as an RDD
    inferred = objects.sparkSession.read.option("dropFieldIfAllNull", with_values).json(objects.rdd.map(lambda row: row[0]))
    return T.StructType([f for f in inferred.schema.fields if f.name != "_corrupt_record"])


def merge_types(stored: T.DataType, landed: T.DataType, valued: T.DataType | None, name: str) -> T.DataType:
    """The stored type, with the fields that landed objects add; a type that doesn't fit in raises.

    ``valued`` is the landed type as far as it holds values: of a field that is null throughout only the name is known.
    """
    if isinstance(stored, T.StructType) and isinstance(landed, T.StructType):
        merged = merge_schemas(stored, landed, valued if isinstance(valued, T.StructType) else T.StructType(), f"{name}.")
        return T.StructType(sorted(merged.fields, key=lambda f: f.name))
    if isinstance(stored, T.ArrayType) and isinstance(landed, T.ArrayType):
        inner = valued.elementType if isinstance(valued, T.ArrayType) else None
        return T.ArrayType(merge_types(stored.elementType, landed.elementType, inner, f"{name}[]"), True)
    wider = isinstance(stored, T.DoubleType) and isinstance(valued, T.LongType)
    as_text = isinstance(stored, T.StringType) and not isinstance(valued, (T.StructType, T.ArrayType))
    if valued is None or valued == stored or wider or as_text:
        return stored
    raise SchemaConflictError(f"field {name!r}: stored {stored.simpleString()}, landed {valued.simpleString()}")


def merge_schemas(
    stored: T.StructType, landed: T.StructType, valued: T.StructType | None = None, within: str = ""
) -> T.StructType:
    """Stored fields, widened by what landed objects add to nested ones, then new fields as nullable columns."""
    types = {f.name: f.dataType for f in landed.fields}
    values = types if valued is None else {f.name: f.dataType for f in valued.fields}
    known = [
        T.StructField(f.name, merge_types(f.dataType, types[f.name], values.get(f.name), within + f.name), True)
        if f.name in types else f
        for f in stored.fields
    ]
    return T.StructType(known + [f for f in landed.fields if f.name not in stored.names])


@dataclass(frozen=True)
class StoredSchema:
    """A dataset's schema and the files it was inferred from, by name: a file may land late with an old timestamp."""

    schema: T.StructType
    files: tuple[str, ...] = ()

    def to_json(self) -> str:
        return json.dumps({"schema": json.loads(self.schema.json()), "files": self.files})

    @staticmethod
    def from_json(text: str) -> "StoredSchema":
        d = json.loads(text)
        return StoredSchema(T.StructType.fromJson(d["schema"]), tuple(d["files"]))


def resolve_schema(spark: SparkSession, landing_dir: str, dataset: str, schema_path: str) -> T.StructType | None:
    """The dataset's schema: stored, widened by files landed since; None if nothing landed yet."""
    return _schema_and_states(spark, landing_dir, dataset, schema_path)[0]


def _schema_and_states(spark: SparkSession, landing_dir: str, dataset: str, schema_path: str) -> tuple:
    """The dataset's schema, and the ``range_states`` of the files that landed since it was stored."""
    text = fs.read_text(schema_path)
    stored = StoredSchema.from_json(text) if text else None
    files = landed_files(landing_dir, dataset)
    known = set(stored.files) if stored else set()
    new = [f for f in files if f[0] not in known]
    if not new:
        return stored.schema if stored else None, {}
    listed = spark.createDataFrame([f[:2] for f in new], "path string, length long")
    states = range_states(listed)
    objects = read_objects(listed, states)
    schema = landed = infer_schema(objects)
    if stored:
        try:
            schema = merge_schemas(stored.schema, landed)
        except SchemaConflictError:
            # a field that is null in all new files looks like text: see what types the values have
            schema = merge_schemas(stored.schema, landed, infer_schema(objects, with_values=True))
    fs.write_text(schema_path, StoredSchema(schema, tuple(sorted(known.union(f[0] for f in new)))).to_json())
    return schema, states


def read_json_stream(spark: SparkSession, landing_dir: str, dataset: str, schema: T.StructType,
                     states: dict[tuple[str, int], tuple[bool, int]] | None = None) -> DataFrame:
    """A file stream of the dataset's landed arrays, one row per element; many tasks read a large file.

    ``states`` are the ``range_states`` of large files, which save tasks from reading what comes before their range.
    """
    listing = "path string, modificationTime timestamp, length long, content binary"
    files = (spark.readStream.format("binaryFile").schema(listing).option("maxFileAge", ANY_AGE)
             .option("pathGlobFilter", dataset_glob(dataset)).load(landing_dir))
    objects = read_objects(files.select("path", "length"), states or {})
    return objects.select(F.from_json("value", schema).alias("row")).select("row.*")


@dataclass(frozen=True)
class BronzeLayout:
    """Where ingested datasets go: tables, checkpoints and stored schemas."""

    root: str

    def table(self, dataset: str) -> str:
        return f"{self.root}/bronze/{dataset}"

    def checkpoint(self, dataset: str) -> str:
        return f"{self.root}/_checkpoints/bronze_{dataset}"

    def schema(self, dataset: str) -> str:
        return f"{self.root}/_schemas/{dataset}.json"


def read_bronze(spark: SparkSession, layout: BronzeLayout, dataset: str) -> DataFrame | None:
    text = fs.read_text(layout.schema(dataset))
    if not text or not fs.exists_path(layout.table(dataset)):
        return None
    return spark.read.schema(StoredSchema.from_json(text).schema).parquet(layout.table(dataset))


def ingest_dataset(spark: SparkSession, landing_dir: str, dataset: str, layout: BronzeLayout,
                   timeout_s: float | None = None,
                   change: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> int:
    """Append the dataset's newly landed files, after ``change``, to its bronze table; returns the rows taken."""
    schema, states = _schema_and_states(spark, landing_dir, dataset, layout.schema(dataset))
    if schema is None:
        return 0
    rows = read_json_stream(spark, landing_dir, dataset, schema, states)
    stream = change(rows.observe("landed", F.count("*").alias("rows")))
    query = (stream.writeStream.format("parquet").option("checkpointLocation", layout.checkpoint(dataset))
             .queryName(f"bronze_{dataset}").trigger(availableNow=True).start(layout.table(dataset)))
    run_available(query, timeout_s)
    return sum(batch.observedMetrics["landed"].rows for batch in query.recentProgress if batch.observedMetrics)


MANIFEST_REPORT = T.StructType([T.StructField("dataset", T.StringType(), False),
                                T.StructField("landed", T.BooleanType(), False),
                                T.StructField("rows_loaded", T.LongType(), False)])


def ingest_manifest(spark: SparkSession, manifest: DataFrame, landing_dir: str, layout: BronzeLayout,
                    timeout_s: float | None = None) -> DataFrame:
    """Ingest every dataset the manifest names; report whether it landed and rows loaded now.

    The manifest is configuration, one small row per dataset: its distinct
    names are read on the driver to start one ingest stream each. A dataset
    listed twice is loaded once; one that never landed is reported, not fatal.
    """
    names = [r["file"] for r in manifest.select("file").distinct().collect()]
    report = []
    for name in sorted(names):
        landed = bool(landed_files(landing_dir, name))
        rows = ingest_dataset(spark, landing_dir, name, layout, timeout_s) if landed else 0
        report.append((name, landed, int(rows)))
    return spark.createDataFrame(report, MANIFEST_REPORT)


INVENTORY = T.StructType([T.StructField("file_name", T.StringType(), False),
                          T.StructField("size_bytes", T.LongType(), False)])


def list_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every regular file under the landing folder (recursively) with its size; contents are not read.

    The listing is file-system metadata, hidden and checkpoint files
    included, which Spark's file sources would skip.
    """
    return spark.createDataFrame(fs.list_files_recursive(landing_dir), INVENTORY)


def schema_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A schema as rows of (column_name, data_type)."""
    rows = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    return spark.createDataFrame(rows, "column_name string, data_type string")

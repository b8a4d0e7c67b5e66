"""Reading stored tables, as snapshots or as streams of appended rows.

A table lives under a folder; ``name`` may be a Parquet folder in it, called
``name`` or ``name.parquet``, or a single Parquet file ``name.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tarmac.sources import fs


# a file stream skips files much older than the newest it has seen, unless told otherwise
ANY_AGE = "36500d"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: ``name.parquet`` if present, else ``name``."""
    candidate = f"{root.rstrip('/')}/{name}.parquet"
    return candidate if fs.exists_path(candidate) else f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A snapshot of table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_table_stream(spark: SparkSession, root: str, name: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows appended to table ``name`` since the stream's checkpoint.

    A single-file table is read through its folder with a file-name filter,
    since a file stream needs a folder. A folder written by a streaming file
    sink is read through its commit log, so only committed files are seen.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if fs.is_file(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)

"""The ride tables of one data folder, as batch DataFrames."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.dedup import first_per_key, first_per_rare_key
from tarmac.operators.spread import spread
from tarmac.plans.staging import staged_rides
from tarmac.schema import LOOKUP_TABLES, RIDE_COLUMNS
from tarmac.session import new_workspace, pin_utc
from tarmac.sources import fs
from tarmac.sources.tables import read_table

MESSAGES = "ride_messages"
BACKFILL = "backfill_rides"


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, data_dir, MESSAGES)


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, data_dir, BACKFILL)


def lookups(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in LOOKUP_TABLES}


def staged(spark: SparkSession, data_dir: str, with_flow: bool = False) -> DataFrame:
    """Staged rides of both flows, every row (see ``tarmac.plans.staging``)."""
    return staged_rides(spread(messages(spark, data_dir)), backfill(spark, data_dir), with_flow=with_flow)


def first_seen(staged_df: DataFrame) -> DataFrame:
    """One row per ride_id (NULL one value): earliest booking, then smallest columns, NULLs last."""
    return first_per_key(staged_df, ["ride_id"], ["booking_timestamp"])


def rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """One staged row per non-NULL ride_id, the first as ``first_seen`` defines it."""
    s = staged(spark, data_dir).where(F.col("ride_id").isNotNull())
    return first_seen(s).select(*RIDE_COLUMNS)


# --- silver tables written once per application and state of the data folder ------------------

_SILVER: dict[tuple, str] = {}
_LOCK = threading.Lock()


def silver_root(spark: SparkSession, data_dir: str) -> str:
    """Folder holding ``stg_rides`` and ``first_seen_rides`` for ``data_dir``, written on first use
    and again after files were added or replaced.

    Reports read these stored tables instead of parsing the topic and
    deduplicating again: the JSON is parsed once, the dedup shuffle runs once,
    and each report reads only its columns from Parquet. The folder lies in
    the session's shared checkpoint folder, so the tables survive lost
    executors and cut the lineage of every report.
    """
    pin_utc(spark)
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), fs.ride_files(data_dir))
    with _LOCK:
        if key not in _SILVER:
            root = new_workspace(spark, "silver")
            staged(spark, data_dir, with_flow=True).write.parquet(f"{root}/stg_rides")
            stored = spark.read.parquet(f"{root}/stg_rides").select(*RIDE_COLUMNS)
            first_per_rare_key(stored, "ride_id", ["booking_timestamp"]).write.parquet(f"{root}/first_seen_rides")
            _SILVER[key] = root
        return _SILVER[key]


def staged_table(spark: SparkSession, data_dir: str, with_flow: bool = False) -> DataFrame:
    """Stored staged rides of both flows, every row; when asked, with the columns ``flow`` and ``sent_at``."""
    df = spark.read.parquet(f"{silver_root(spark, data_dir)}/stg_rides")
    return df if with_flow else df.select(*RIDE_COLUMNS)


def rides_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored first-seen rides, one per non-NULL ride_id."""
    df = spark.read.parquet(f"{silver_root(spark, data_dir)}/first_seen_rides")
    return df.where(F.col("ride_id").isNotNull()).select(*RIDE_COLUMNS)

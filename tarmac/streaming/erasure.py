"""Erasing the personal data of passengers who asked for it, while their rides stay for accounting.

Requests are kept beside the tables as hashes of passenger ids. Every run reads them and blanks the personal fields of
these passengers' rides as they enter bronze, so no later run or full refresh brings the values back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.payload import parse_json_object
from tarmac.sources import fs

PERSONAL_FIELDS = ("passenger_id", "passenger_name", "passenger_email", "passenger_phone", "pickup_address",
                   "pickup_latitude", "pickup_longitude", "dropoff_address", "dropoff_latitude", "dropoff_longitude")

# A JSON value: text (cut off by the end of a damaged payload, perhaps), a flat object or array, or a bare word.
_VALUE = r'(?:"[^"\\]*+(?:\\.[^"\\]*+)*+(?:"|\\?\z)|\{[^{}]*+\}|\[[^\[\]]*+\]|[^",{}\[\]\s]++)'
_PERSONAL_VALUE = rf'("(?:{"|".join(PERSONAL_FIELDS)})"\s*:\s*){_VALUE}'
_PASSENGER_ID = r'"passenger_id"\s*:\s*"([^"\\]*)"'


def _requests_path(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/_erased_passengers"


def add_requests(passenger_ids: DataFrame, warehouse: str) -> None:
    """Remember the ids in the first column of ``passenger_ids``; NULLs are ignored."""
    ids = passenger_ids.select(F.sha2(F.col(passenger_ids.columns[0]), 256).alias("erased")).where("erased is not null")
    ids.distinct().write.mode("append").parquet(_requests_path(warehouse))


def requests(spark: SparkSession, warehouse: str) -> DataFrame | None:
    """Hashes of the passenger ids to erase, or None when nobody asked."""
    path = _requests_path(warehouse)
    return spark.read.schema("erased string").parquet(path).distinct() if fs.exists_path(path) else None


def blank_rides(rides: DataFrame, erased: DataFrame | None) -> DataFrame:
    """``rides`` with the personal fields of erased passengers NULL; other rows and fields are unchanged."""
    if erased is None:
        return rides
    joined = rides.join(erased, F.sha2("passenger_id", 256) == F.col("erased"), "left")
    kept = F.col("erased").isNull()
    return joined.select(*[F.when(kept, F.col(c)).alias(c) if c in PERSONAL_FIELDS else F.col(c) for c in rides.columns])


def blank_messages(rides_raw: DataFrame, erased: DataFrame | None) -> DataFrame:
    """``rides_raw`` with the personal fields in erased passengers' payloads set to null, in damaged payloads too."""
    if erased is None:
        return rides_raw
    ride = parse_json_object(F.col("rides"), T.StructType([T.StructField("passenger_id", T.StringType())]))
    passenger = F.when(ride.isNull(), F.regexp_extract("rides", _PASSENGER_ID, 1)).otherwise(ride["passenger_id"])
    joined = (rides_raw.withColumn("_passenger", F.sha2(passenger, 256))
              .join(erased, F.col("_passenger") == F.col("erased"), "left"))
    text = F.when(F.col("erased").isNull(), F.col("rides")).otherwise(F.regexp_replace("rides", _PERSONAL_VALUE, "$1null"))
    value = F.when(F.col("erased").isNull(), F.col("value")).otherwise(text.cast("binary"))
    changed = {"rides": text, "value": value}
    return joined.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in rides_raw.columns])

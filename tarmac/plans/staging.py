"""Staging: parsed messages and cast bulk rows as one 43-column ride table.

Both flows end in the same types: ``booking_timestamp`` is ISO-8601 text read
as UTC (converted to UTC when it carries an offset), anything else NULL;
``rating`` is truncated toward zero to a whole number. Text keeps its case,
spaces and newlines. Repeated rows, retried sends and a ride delivered by
both flows stay separate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.payload import decode_payload, parse_json_object
from tarmac.functions.time import to_event_time
from tarmac.operators.conform import flatten, union_sources
from tarmac.schema import DELIVERED_SCHEMA, ENVELOPE_SCHEMA, RIDE_FIELDS

MESSAGE_FLOW = "message"
BULK_FLOW = "bulk"


def decode_messages(messages: DataFrame) -> DataFrame:
    """The envelope unchanged plus ``rides``, the payload decoded as UTF-8."""
    return messages.select(*[F.col(f.name) for f in ENVELOPE_SCHEMA.fields],
                           decode_payload(F.col("value")).alias("rides"))


def _to_staged(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    cols = []
    for name, dtype in RIDE_FIELDS:
        c = F.col(name)
        if name == "booking_timestamp":
            src = df.schema[name].dataType
            cols.append((c if isinstance(src, T.TimestampType) else to_event_time(c.cast("string"))).alias(name))
        elif name == "rating":
            cols.append(c.try_cast("double").try_cast("long").alias(name))
        else:
            cols.append(c.try_cast(dtype).alias(name))
    return df.select(*cols, *keep)


def stage_messages(rides_raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stream flow: each message's JSON object read against the 43 ride fields.

    ``rides_raw`` needs the ``rides`` text column (see ``decode_messages``);
    its columns ``keep`` follow the ride's.
    """
    parsed = rides_raw.select(parse_json_object(F.col("rides"), DELIVERED_SCHEMA).alias("_r"), *keep)
    return _to_staged(flatten(parsed, "_r", keep), keep)


def stage_bulk(bulk: DataFrame) -> DataFrame:
    """Bulk flow: the 43 ride columns of each bulk row, cast to the staged types."""
    return _to_staged(bulk)


def staged_rides(messages: DataFrame, bulk: DataFrame, with_flow: bool = False) -> DataFrame:
    """Both flows, UNION ALL by name. ``messages`` is the raw topic envelope.

    With ``with_flow`` two more columns tell which ``flow`` delivered each row
    and when its message was sent (``sent_at``, NULL for bulk rides).
    """
    if not with_flow:
        return union_sources(stage_messages(decode_messages(messages)), stage_bulk(bulk))
    stream = stage_messages(decode_messages(messages), ("timestamp",)).withColumnRenamed("timestamp", "sent_at")
    stream = stream.withColumn("flow", F.lit(MESSAGE_FLOW))
    batch = stage_bulk(bulk).withColumns({"sent_at": F.lit(None).cast("timestamp"), "flow": F.lit(BULK_FLOW)})
    return union_sources(stream, batch)

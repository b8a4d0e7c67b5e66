"""Publishing rides to the ride topic: one keyless JSON message per ride.

With a broker (``format="kafka"``) the connector writes ``key``, ``value`` and
``topic``; offsets, partitions and times are the broker's. Offline the
messages are appended to a folder of envelope files in the same columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.payload import to_payload
from tarmac.schema import RIDE_COLUMNS


@dataclass(frozen=True)
class TopicSink:
    topic: str
    format: str = "kafka"
    options: dict = field(default_factory=dict)
    path: str | None = None


def ride_messages(rides: DataFrame, topic: str, columns: list[str] = RIDE_COLUMNS) -> DataFrame:
    """One message per row: NULL key, the ride as UTF-8 JSON (NULLs written as null), the topic."""
    return rides.select(F.lit(None).cast("binary").alias("key"),
                        to_payload(columns).cast("binary").alias("value"),
                        F.lit(topic).alias("topic"))


def publish(rides: DataFrame, sink: TopicSink) -> DataFrame:
    """Send every row of ``rides`` (copies included) and return the messages sent."""
    messages = ride_messages(rides, sink.topic)
    if sink.format == "kafka":
        messages.write.format("kafka").options(**sink.options).option("topic", sink.topic).save()
    else:
        messages.write.mode("append").format(sink.format).options(**sink.options).save(sink.path)
    return messages

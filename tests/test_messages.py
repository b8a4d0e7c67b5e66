"""Reading an exported topic by offset. The messages are made up for the tests."""

import json
import os
import time
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tarmac.schema import ENVELOPE_SCHEMA
from tarmac.sources.messages import ExportReader, MessageSource, next_position
from tarmac.streaming import flows


def export(spark, path, partition, offsets, name=None):
    rows = [(None, f'{{"ride_id": "{partition}-{i}"}}'.encode(), "rides", partition, i, datetime(2026, 4, 1), 0) for i in offsets]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def ingest(spark, scratch, most=10):
    """Take what is waiting; returns the stored (partition, offset) pairs and the sizes of all batches so far."""
    layout = flows.Layout(scratch)
    flows.ingest_messages(spark, MessageSource(format="parquet", path=f"{scratch}/topic", max_per_batch=most, min_partitions=3), layout)
    stored = spark.read.parquet(layout.table("bronze", "rides_raw"))
    return sorted((r.partition, r.offset) for r in stored.collect())


def batches(scratch):
    return len([f for f in os.listdir(f"{scratch}/_checkpoints/rides_raw/commits") if f.isdigit()])


def test_batches_are_bounded_and_a_restart_goes_on_by_offset(spark, scratch):
    export(spark, f"{scratch}/topic", 0, range(100, 125))
    export(spark, f"{scratch}/topic", 1, range(7, 15))
    expected = [(0, i) for i in range(100, 125)] + [(1, i) for i in range(7, 15)]
    assert ingest(spark, scratch) == expected and batches(scratch) == 4
    assert ingest(spark, scratch) == expected and batches(scratch) == 4
    # one file with messages already taken, new ones and a new partition, dated eight days back
    before = set(os.listdir(f"{scratch}/topic"))
    export(spark, f"{scratch}/topic", 0, range(120, 131))
    export(spark, f"{scratch}/topic", 2, range(3))
    for name in set(os.listdir(f"{scratch}/topic")) - before:
        os.utime(f"{scratch}/topic/{name}", (time.time() - 8 * 86400,) * 2)
    expected += [(0, i) for i in range(125, 131)] + [(2, i) for i in range(3)]
    assert ingest(spark, scratch) == sorted(expected) and batches(scratch) == 5


@pytest.mark.parametrize("later", [range(12, 20), [10, 11, 13]])
def test_lost_offsets_fail_the_run(spark, scratch, later):
    export(spark, f"{scratch}/topic", 0, range(10))
    ingest(spark, scratch)
    export(spark, f"{scratch}/topic", 0, later)
    with pytest.raises(StreamingQueryException, match="no longer holds offset"):
        ingest(spark, scratch)


def test_partitions_advance_by_their_share():
    assert next_position({"0": 0, "1": 5}, {"0": 30, "1": 15}, 8) == {"0": 6, "1": 7}
    assert next_position({"0": 0, "1": 5}, {"0": 3, "1": 5}, 8) == {"0": 3, "1": 5}
    assert sum(next_position({str(i): 0 for i in range(9)}, {str(i): 2 for i in range(9)}, 5).values()) == 5


def test_small_batches_are_read_by_few_tasks_of_equal_size():
    index = [("file", p, 0, 2_499) for p in range(4)]
    reader = ExportReader(ENVELOPE_SCHEMA, {"maxOffsetsPerTrigger": "10000", "minPartitions": "12", "index": json.dumps(index)})
    ranges = reader.partitions(reader.initialOffset(), reader.latestOffset())
    assert [(r.partition, r.start, r.end) for r in ranges] == [(p, 0, 2_500) for p in range(4)]

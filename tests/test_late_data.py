"""Late files and rides are taken, and later runs see them. The rides are made up for the tests."""

import json
import os
import shutil
import time
from datetime import datetime
from glob import glob

import pytest

from tarmac.plans import inputs
from tarmac.schema import STAGED_SCHEMA
from tarmac.sources import landing
from tarmac.streaming import flows, jobs
from tarmac.streaming.store import AppendTable, SnapshotTable
from tests.conftest import data_dir


def land(folder, name, rows, days_old):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        json.dump(rows, f)
    then = time.time() - days_old * 86400
    os.utime(path, (then, then))


def test_files_with_old_timestamps_are_loaded(spark, scratch):
    folder, layout = f"{scratch}/landing", landing.BronzeLayout(scratch)
    land(folder, "bulk_rides-1.json", [{"ride_id": "a", "n": 1}], 0)
    assert landing.ingest_dataset(spark, folder, "bulk_rides", layout) == 1
    land(folder, "bulk_rides-2.json", [{"ride_id": "b", "extra": "e"}], 8)
    assert landing.ingest_dataset(spark, folder, "bulk_rides", layout) == 1
    assert {r.ride_id: r.extra for r in landing.read_bronze(spark, layout, "bulk_rides").collect()} == {"a": None, "b": "e"}
    land(folder, "bulk_rides-3.json", [{"ride_id": "c", "n": "one"}], 1 / 24)
    with pytest.raises(landing.SchemaConflictError):
        landing.ingest_dataset(spark, folder, "bulk_rides", layout)


def test_bounded_dedup_passes_a_late_ride_seen_for_the_first_time(spark, scratch):
    layout = flows.Layout(scratch)

    def deliver(ride_id, day):
        values = {f.name: None for f in STAGED_SCHEMA.fields} | {"ride_id": ride_id, "booking_timestamp": datetime(2026, 4, day)}
        rows = spark.createDataFrame([tuple(values[f.name] for f in STAGED_SCHEMA.fields)], STAGED_SCHEMA)
        for flow in flows.STG_FLOWS:
            (rows if flow == "stream" else rows.limit(0)).write.mode("append").parquet(
                layout.table("silver", f"stg_rides/{flow}"))
        flows.bounded_dedup_flow(spark, layout, "2 days").awaitTermination()

    for ride_id, day in (("a", 20), ("b", 10), ("c", 21), ("a", 20)):
        deliver(ride_id, day)
    kept = spark.read.parquet(layout.table("silver", "rides_bounded_dedup"))
    assert sorted(r.ride_id for r in kept.collect()) == ["a", "b", "c"]


@pytest.mark.parametrize(("first", "later"), [(8, 64), (64, 8)])
def test_a_stored_table_keeps_its_number_of_buckets(spark, scratch, first, later):
    schema = spark.createDataFrame([], "id long, v string").schema
    old = SnapshotTable(f"{scratch}/t", schema, ["id"], first)
    old.replace(spark.range(200).selectExpr("id", "'old' as v"), 0)
    new = SnapshotTable(f"{scratch}/t", schema, ["id"], later)
    changes = spark.range(20).selectExpr("id", "'new' as v")
    kept = new.read_before(spark, 1, new.touched(changes)).join(changes, "id", "left_anti")
    new.replace(kept.unionByName(changes), 1)
    rows = new.read(spark).groupBy("v").count().collect()
    assert {r.v: r["count"] for r in rows} == {"old": 180, "new": 20}


def test_buckets_double_as_a_table_grows(spark, scratch):
    schema = spark.createDataFrame([], "id long, n long").schema
    table = SnapshotTable(f"{scratch}/t", schema, ["id"], 8, bucket_bytes=1500)
    log = AppendTable(f"{scratch}/log", schema, ["id"], 8, bucket_bytes=1500)
    expected, seen = {}, []
    for batch, (first, last) in enumerate([(0, 40), (20, 600), (5, 6), (500, 4000), (3990, 4001), (0, 9), (7, 3000)]):
        changes = spark.range(first, last).selectExpr("id", f"{batch}L as n")
        expected |= dict.fromkeys(range(first, last), batch)
        for _ in range(2):  # a batch may be written again
            touched = table.touched(changes)
            stored = table.read_before(spark, batch, touched)
            table.replace(stored.join(changes, "id", "left_anti").unionByName(changes), batch)
            known = log.read_before(spark, batch, log.touched(changes))
            log.append(changes.join(known, "id", "left_anti"), batch)
        seen.append(table.buckets)
        rows = SnapshotTable(f"{scratch}/t", schema, ["id"], 8).read(spark).collect()
        assert len(rows) == len(expected) and {r.id: r.n for r in rows} == expected
        assert sorted(r.id for r in log.read(spark).collect()) == sorted(expected)
    assert seen[0] == 8 and seen[-1] >= 32


@pytest.fixture()
def folder(tmp_path):
    """A copy of the tables that may be changed."""
    os.makedirs(tmp_path / "data")
    for name in os.listdir(data_dir("sf0.001")):
        shutil.copyfile(os.path.join(data_dir("sf0.001"), name), tmp_path / "data" / name)
    return str(tmp_path / "data")


def test_reports_include_rows_of_replaced_files(spark, folder, tmp_path):
    def staged():
        return jobs.stage_rides(spark, folder).count(), inputs.staged_table(spark, folder).count()

    path = f"{folder}/backfill_rides.parquet"
    rides = spark.read.parquet(path)
    n, before = rides.count(), staged()
    assert before[0] == before[1]
    messages = jobs.pipeline_for(spark, folder).layout.table("silver", "stg_rides/stream")
    rides.unionByName(rides).coalesce(1).write.parquet(f"{tmp_path}/twice")
    shutil.copyfile(glob(f"{tmp_path}/twice/part-*")[0], path)
    assert staged() == (before[0] + n, before[0] + n)
    assert jobs.pipeline_for(spark, folder).layout.table("silver", "stg_rides/stream") == messages

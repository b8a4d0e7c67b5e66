"""Gold tables written batch by batch: replay, batching and late changes."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from tarmac.plans import gold
from tarmac.schema import STAGED_SCHEMA, RIDE_COLUMNS
from tarmac.streaming import gold as W
from tarmac.streaming.store import AppendTable, SnapshotTable


def _rides(spark, rows):
    """Staged rows from dicts (missing columns NULL)."""
    full = [tuple(r.get(c) for c in RIDE_COLUMNS) for r in rows]
    return spark.createDataFrame(full, STAGED_SCHEMA)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def t(day, hour=0):
    return dt.datetime(2026, 4, day, hour)


# Made-up passenger changes, for the tests only.
CHANGES = [
    {"ride_id": "r1", "passenger_id": "p1", "passenger_name": "Ana", "passenger_email": "a@x", "booking_timestamp": t(1)},
    {"ride_id": "r2", "passenger_id": "p1", "passenger_name": "Ana", "passenger_email": "a@x", "booking_timestamp": t(3)},
    {"ride_id": "r3", "passenger_id": "p1", "passenger_name": "ANA", "passenger_email": "a@x", "booking_timestamp": t(5)},
    {"ride_id": "r4", "passenger_id": "p1", "passenger_name": "Ana", "passenger_email": "b@x", "booking_timestamp": t(7)},
    {"ride_id": "r5", "passenger_id": "p2", "passenger_name": "Bo", "booking_timestamp": t(2)},
    {"ride_id": "r6", "passenger_id": "p2", "passenger_name": None, "booking_timestamp": t(4)},
    {"ride_id": "r7", "passenger_id": None, "passenger_name": "X", "booking_timestamp": t(4)},
    {"ride_id": "r8", "passenger_id": "p3", "passenger_name": "Cy", "booking_timestamp": None},
]


def _history(spark, root, batches):
    table = SnapshotTable(f"{root}/hist", W.CONTACT_SCHEMA, ["passenger_id"], buckets=4)
    log = AppendTable(f"{root}/log", W.CONTACT_LOG_SCHEMA)
    writer = W.ContactHistoryWriter(table, log)
    for i, rows in enumerate(batches):
        writer(_rides(spark, rows), i)
    return _sorted(table.read(spark).collect())


def test_contact_history_is_independent_of_batching_and_replay(spark, scratch):
    whole = _history(spark, f"{scratch}/a", [CHANGES])
    reordered = [CHANGES[3:5], CHANGES[0:1] + CHANGES[6:], CHANGES[1:3] + CHANGES[5:6]]
    assert _history(spark, f"{scratch}/b", reordered) == whole
    # a replayed batch id recomputes the same snapshot
    table = SnapshotTable(f"{scratch}/c/hist", W.CONTACT_SCHEMA, ["passenger_id"], buckets=4)
    log = AppendTable(f"{scratch}/c/log", W.CONTACT_LOG_SCHEMA)
    writer = W.ContactHistoryWriter(table, log)
    writer(_rides(spark, reordered[0]), 0)
    writer(_rides(spark, reordered[1]), 1)
    writer(_rides(spark, reordered[1]), 1)
    writer(_rides(spark, reordered[2]), 2)
    assert _sorted(table.read(spark).collect()) == whole


def test_contact_history_versions(spark, scratch):
    rows = _history(spark, scratch, [CHANGES])
    p1 = sorted((r for r in rows if r[0] == "p1"), key=lambda r: r[4])
    assert [(r[1], r[2], r[4], r[5], r[6]) for r in p1] == [
        ("Ana", "a@x", t(1), t(5), False), ("ANA", "a@x", t(5), t(7), False), ("Ana", "b@x", t(7), None, True)]
    p2 = sorted((r for r in rows if r[0] == "p2"), key=lambda r: r[4])
    assert [(r[1], r[4], r[6]) for r in p2] == [("Bo", t(2), False), (None, t(4), True)]
    assert not [r for r in rows if r[0] in (None, "p3")]


def test_late_change_is_spliced_between_neighbours(spark, scratch):
    late = {"ride_id": "r9", "passenger_id": "p1", "passenger_name": "Zed", "passenger_email": "a@x",
            "booking_timestamp": t(2)}
    rows = _history(spark, scratch, [CHANGES, [late]])
    p1 = sorted(((r[1], r[4], r[5]) for r in rows if r[0] == "p1"), key=lambda r: r[1])
    assert p1[:3] == [("Ana", t(1), t(2)), ("Zed", t(2), t(3)), ("Ana", t(3), t(5))]


def test_only_changes_around_new_ones_are_read_again(spark):
    """Histories spliced batch by batch equal those of all changes, though the log lacks what shouldn't be needed."""
    rng = random.Random(4)
    rows = [(f"p{rng.randrange(3)}", t(1) + dt.timedelta(hours=rng.randrange(400)), f"r{i}", rng.choice(["Ana", "Bo", None]), None, None)
            for i in range(240)]
    schema = "passenger_id string, booking_timestamp timestamp, ride_id string, passenger_name string, passenger_email string, passenger_phone string"
    late = [("p0", t(3), "late", "Zed", None, None)]
    before = spark.createDataFrame(rows, schema)
    stored = gold.contact_history(before)
    expected = _sorted(gold.contact_history(spark.createDataFrame(rows + late, schema)).collect())
    resumes = min((r.valid_from for r in stored.where("passenger_id = 'p0'").collect() if r.valid_from > t(3)))
    needed = before.where((F.col("passenger_id") == "p0") & (F.col("booking_timestamp") >= F.lit(t(3))) & (F.col("booking_timestamp") < F.lit(resumes)))
    assert needed.count() < 10
    assert _sorted(gold.merge_contact_history(stored, needed, spark.createDataFrame(late, schema)).collect()) == expected

    history, log = gold.contact_history(before.limit(0)), before.limit(0)
    for start in range(0, 240, 80):
        new = spark.createDataFrame(rows[start : start + 80], schema)
        history = spark.createDataFrame(gold.merge_contact_history(history, log, new).collect(), stored.schema)
        log = spark.createDataFrame(rows[: start + 80], schema)
    assert _sorted(history.collect()) == _sorted(stored.collect())


def _latest(spark, root, batches):
    table = SnapshotTable(f"{root}/latest", W.PASSENGER_LATEST_SCHEMA, ["passenger_id"], buckets=4)
    rejects = AppendTable(f"{root}/rejects", W.REJECTS_SCHEMA)
    writer = W.PassengerLatestWriter(table, rejects)
    for i, rows in enumerate(batches):
        writer(_rides(spark, rows), i)
    latest = _sorted(table.read(spark).select(*gold.PASSENGER_LATEST_COLUMNS).collect())
    rejected = rejects.read(spark).agg(F.sum("rejected_rows")).collect()[0][0]
    return latest, rejected


def test_latest_upsert_ignores_arrival_order(spark, scratch):
    whole, rejected = _latest(spark, f"{scratch}/a", [CHANGES])
    late_first, rejected2 = _latest(spark, f"{scratch}/b", [CHANGES[3:], CHANGES[:3]])
    assert whole == late_first and rejected == rejected2 == 2
    assert [r for r in whole if r[0] == "p1"] == [("p1", "Ana", "b@x", None, t(7))]


def test_first_seen_dimension_never_updates(spark, scratch):
    table = AppendTable(f"{scratch}/dim", W.first_seen_schema(gold.DIM_PASSENGER), ["passenger_id"], buckets=4)
    writer = W.FirstSeenWriter(table, gold.DIM_PASSENGER)
    obt_rows = lambda rows: _rides(spark, rows).withColumn("vehicle_make", F.lit(None).cast("string"))
    writer(obt_rows(CHANGES[1:2]), 0)
    writer(obt_rows(CHANGES[0:1] + CHANGES[2:]), 1)
    writer(obt_rows(CHANGES[0:1] + CHANGES[2:]), 1)
    writer(obt_rows([]), 2)
    rows = {r.passenger_id: r for r in table.read(spark).collect()}
    assert set(rows) == {"p1", "p2", "p3"}
    assert rows["p1"].passenger_name == "Ana"
    assert table.read(spark).count() == 3


def _location(spark, root, batches):
    table = SnapshotTable(f"{root}/loc", W.LOCATION_SCHEMA, ["pickup_city_id"], buckets=4)
    writer = W.LocationWriter(table)
    schema = W.OBT_SCHEMA
    for i, rows in enumerate(batches):
        df = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
        writer(df, i)
    return _sorted(table.read(spark).collect())


CITY_ROWS = [
    {"pickup_city_id": 2, "pickup_city": "Marrowfeild", "city_updated_at": "2026-01-02T07:41:12.208+00:00", "region": "West"},
    {"pickup_city_id": 2, "pickup_city": "Marrowfield", "city_updated_at": "2026-04-15T10:02:44.917+00:00", "region": "West"},
    {"pickup_city_id": 7, "pickup_city": "Velmont", "city_updated_at": "2026-04-20T09:00:00.000+05:30", "region": "South "},
    {"pickup_city_id": 7, "pickup_city": "Velmont", "city_updated_at": "not a time", "region": "South"},
    {"pickup_city_id": None, "pickup_city": "X", "city_updated_at": "2026-01-02T07:41:12.208+00:00"},
]


def test_location_history_splices_late_versions(spark, scratch):
    whole = _location(spark, f"{scratch}/a", [CITY_ROWS])
    late = _location(spark, f"{scratch}/b", [CITY_ROWS[1:], CITY_ROWS[:1], CITY_ROWS[:1]])
    assert whole == late
    city2 = sorted((r for r in whole if r[0] == 2), key=lambda r: r[5])
    assert city2[0][6] == city2[1][5] and city2[1][6] is None and city2[1][7] is True and city2[0][7] is False
    city7 = [r for r in whole if r[0] == 7]
    assert len(city7) == 1 and city7[0][3] == "South " and city7[0][5] == dt.datetime(2026, 4, 20, 3, 30)


def test_snapshot_rewrites_only_touched_buckets(spark, scratch):
    table = SnapshotTable(f"{scratch}/latest", W.PASSENGER_LATEST_SCHEMA, ["passenger_id"], buckets=8)
    writer = W.PassengerLatestWriter(table, AppendTable(f"{scratch}/rejects", W.REJECTS_SCHEMA))
    many = [{"ride_id": f"r{i}", "passenger_id": f"p{i}", "booking_timestamp": t(1)} for i in range(200)]
    writer(_rides(spark, many), 0)
    writer(_rides(spark, [{"ride_id": "x", "passenger_id": "p7", "booking_timestamp": t(9)}]), 1)
    import os
    local = table.folder(1).replace("file:", "")
    assert len([d for d in os.listdir(local) if d.startswith("bucket=")]) == 1
    rows = {r.passenger_id: r.last_booked_at for r in table.read(spark).collect()}
    assert len(rows) == 200 and rows["p7"] == t(9) and rows["p8"] == t(1)


def test_first_seen_reads_only_touched_buckets(spark, scratch):
    table = AppendTable(f"{scratch}/dim", W.first_seen_schema(gold.DIM_PASSENGER), ["passenger_id"], buckets=8)
    writer = W.FirstSeenWriter(table, gold.DIM_PASSENGER)
    obt_rows = lambda rows: _rides(spark, rows).withColumn("vehicle_make", F.lit(None).cast("string"))
    writer(obt_rows([{"ride_id": f"r{i}", "passenger_id": f"p{i}", "booking_timestamp": t(1)} for i in range(200)]), 0)
    probe = obt_rows([{"ride_id": "x", "passenger_id": "p7", "booking_timestamp": t(2)}])
    touched = table.touched(probe.select("passenger_id"))
    stored = table.read_before(spark, 1, touched)
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert len(touched) == 1 and re.search(rf"PartitionFilters: \[[^\]]*bucket#\d+ IN \([^)]*\b{touched[0]}of8\b", plan)
    in_bucket = table.read(spark).withColumn("b", table.bucket_of()).where(F.col("b") == touched[0]).count()
    assert 0 < stored.count() == in_bucket < 200


def test_crashed_attempt_is_invisible_and_retry_replaces_it(spark, scratch):
    import os
    table = AppendTable(f"{scratch}/dim", W.first_seen_schema(gold.DIM_PASSENGER), ["passenger_id"], buckets=4)
    writer = W.FirstSeenWriter(table, gold.DIM_PASSENGER)
    obt_rows = lambda rows: _rides(spark, rows).withColumn("vehicle_make", F.lit(None).cast("string"))
    writer(obt_rows(CHANGES[:2]), 0)
    # a crashed attempt of batch 1: rows written, no commit marker
    partial = obt_rows(CHANGES[4:5]).select("passenger_id", "passenger_name", "passenger_email", "passenger_phone")
    partial.write.parquet(table.folder(1) + "/bucket=0")
    assert table.committed() == [0]
    assert {r.passenger_id for r in table.read(spark).collect()} == {"p1"}
    writer(obt_rows(CHANGES[2:]), 1)
    assert table.committed() == [0, 1]
    rows = table.read(spark).collect()
    assert sorted(r.passenger_id for r in rows) == ["p1", "p2", "p3"]
    assert not os.path.exists(table.folder(1).replace("file:", "") + "/bucket=0/_SUCCESS")


def test_a_first_batch_is_not_searched_for_stored_keys(spark, scratch, monkeypatch):
    table = AppendTable(f"{scratch}/first", W.first_seen_schema(gold.DIM_PASSENGER), ["passenger_id"], buckets=4)
    searched = []
    monkeypatch.setattr(table, "touched", lambda rows: searched.append(rows) or AppendTable.touched(table, rows))
    writer = W.FirstSeenWriter(table, gold.DIM_PASSENGER)
    writer(_rides(spark, CHANGES[:4]), 0)
    assert not searched
    writer(_rides(spark, CHANGES), 1)
    assert len(searched) == 1 and sorted(r.passenger_id for r in table.read(spark).collect()) == ["p1", "p2", "p3"]

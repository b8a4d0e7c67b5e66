"""Erased passengers' data leaves every layer and stays away. Rides and payloads are made up for the test."""

import json

from pyspark.sql import functions as F

from tarmac.plans.staging import decode_messages
from tarmac.streaming import erasure, jobs
from tarmac.streaming.pipeline import erase_passengers, run_pipeline
from tests.conftest import data_dir
from tests.test_staging import RIDE, _messages


def test_payloads_lose_only_personal_values(spark):
    quoted = RIDE | {"passenger_name": 'Ana "\\ Ruiz', "driver_name": 'says "passenger_name": "x"', "pickup_address": ["a", "b"]}
    payloads = [json.dumps(p).encode() for p in (quoted, RIDE | {"passenger_id": "P-2"}, RIDE | {"passenger_id": None})]
    damaged = json.dumps(RIDE).encode()
    damaged = damaged[:damaged.index(b"First St")]
    erased = spark.createDataFrame([("P-1",)], "id string").select(F.sha2("id", 256).alias("erased"))
    raw = decode_messages(_messages(spark, [*payloads, damaged, None]))
    rows = {r.offset: r for r in erasure.blank_messages(raw, erased).collect()}
    assert json.loads(rows[0].rides) == quoted | dict.fromkeys(erasure.PERSONAL_FIELDS)
    assert [bytes(rows[i].value) for i in (1, 2)] == payloads[1:] and rows[4].value is None
    assert "Ana" not in rows[3].rides and "P-1" not in rows[3].rides and "1 " not in rows[3].rides[-20:]
    assert all(bytes(rows[i].value).decode() == rows[i].rides for i in range(4))


def test_erased_values_leave_every_layer_and_stay_away(spark, scratch):
    config = jobs.config_for(spark, data_dir("sf0.001"), warehouse=f"{scratch}/warehouse")
    before = run_pipeline(spark, config).stg_rides(spark)
    ids = before.where("passenger_id like '%1'").select("passenger_id")
    asked = {r[0] for r in ids.collect()}
    expected = sorted(str(tuple(None if r.passenger_id in asked and c in erasure.PERSONAL_FIELDS else r[c]
                                for c in before.columns)) for r in before.collect())
    erase_passengers(spark, config, ids)
    run = run_pipeline(spark, config)
    assert asked and sorted(str(tuple(r)) for r in run.stg_rides(spark).collect()) == expected
    stored = [run.silver_obt(spark), run.tables.fact.read(spark), run.tables.dims["dim_passenger"].read(spark)]
    assert not any(asked & {r.passenger_id for r in t.select("passenger_id").collect()} for t in stored)
    texts = " ".join(r.rides or "" for r in run.rides_raw(spark).collect())
    assert not any(i in texts for i in asked)

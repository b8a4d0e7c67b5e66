"""The refresh over two deliveries and a rerun: stored rows stay, new rows arrive once."""

from pyspark.sql import functions as F

from tarmac.plans import gold
from tarmac.schema import LOOKUP_TABLES
from tarmac.sources.messages import MessageSource
from tarmac.streaming.pipeline import PipelineConfig, run_pipeline
from tests.conftest import data_dir


def _land(spark, src, dst):
    """Split the given tables into two deliveries under ``dst`` (folders, one file per delivery)."""
    msgs = spark.read.parquet(f"{src}/ride_messages.parquet")
    cut = msgs.approxQuantile("offset", [0.5], 0.0)[0]
    bulk = spark.read.parquet(f"{src}/backfill_rides.parquet").withColumn("_h", F.xxhash64("confirmation_number") % 2)
    for name in LOOKUP_TABLES:
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{dst}/{name}")
    deliveries = [(msgs.where(F.col("offset") <= cut), bulk.where(F.col("_h") == 0).drop("_h")),
                  (msgs.where(F.col("offset") > cut), bulk.where(F.col("_h") != 0).drop("_h"))]
    return deliveries


def _write(delivery, dst):
    msgs, bulk = delivery
    msgs.coalesce(1).write.mode("append").parquet(f"{dst}/ride_messages")
    bulk.coalesce(1).write.mode("append").parquet(f"{dst}/backfill_rides")


def test_two_deliveries_and_a_rerun(spark, scratch):
    src, dst = data_dir("sf0.001"), f"{scratch}/bronze"
    deliveries = _land(spark, src, dst)
    config = PipelineConfig(warehouse=f"{scratch}/warehouse",
                            messages=MessageSource(format="parquet", path=f"{dst}/ride_messages", min_partitions=4),
                            bulk_dir=dst, bulk_table="backfill_rides", lookups_dir=dst)
    _write(deliveries[0], dst)
    run1 = run_pipeline(spark, config)
    dims1 = {n: {tuple(r) for r in t.read(spark).collect()} for n, t in run1.tables.dims.items()}
    fact1 = run1.tables.fact.read(spark).count()
    _write(deliveries[1], dst)
    run2 = run_pipeline(spark, config)
    assert run2.layout.root == run1.layout.root
    # bronze holds every message once, whatever the number of runs
    raw = run2.rides_raw(spark)
    assert raw.count() == spark.read.parquet(f"{src}/ride_messages.parquet").count()
    assert raw.select("partition", "offset").distinct().count() == raw.count()
    # stored dimension rows never change; new keys come from the second delivery's rows only
    obt = run2.silver_obt(spark)
    for spec in gold.DIMENSIONS:
        rows2 = {tuple(r) for r in run2.tables.dims[spec.name].read(spark).collect()}
        assert dims1[spec.name] <= rows2
        keys1 = {r[0] for r in dims1[spec.name]}
        expected = gold.first_rows(obt, spec).collect()
        assert {r[0] for r in rows2} == {r[0] for r in expected}
        assert len(rows2) == len(expected)
        for r in rows2 - dims1[spec.name]:
            assert r[0] not in keys1
    assert run2.tables.fact.read(spark).count() >= fact1
    # a rerun with nothing new commits no new batch anywhere
    before = {n: t.committed() for n, t in run2.tables.dims.items()}
    run3 = run_pipeline(spark, config)
    assert {n: t.committed() for n, t in run3.tables.dims.items()} == before
    assert run3.tables.fact.read(spark).count() == run2.tables.fact.read(spark).count()


def test_stages_resume_where_they_stopped(spark, scratch):
    from dataclasses import replace

    from tarmac.streaming.jobs import config_for
    d = data_dir("sf0.001")
    whole = run_pipeline(spark, config_for(spark, d, warehouse=f"{scratch}/whole"))
    stepwise = config_for(spark, d, warehouse=f"{scratch}/steps")
    for stages in (("bronze",), ("silver",), ("gold",), ("bronze", "silver", "gold")):
        run = run_pipeline(spark, replace(stepwise, stages=stages))
    for name, table in whole.tables.dims.items():
        assert sorted(map(str, table.read(spark).collect())) == sorted(map(str, run.tables.dims[name].read(spark).collect()))
    assert sorted(map(str, whole.tables.fact.read(spark).collect())) == \
        sorted(map(str, run.tables.fact.read(spark).collect()))
    assert sorted(map(str, whole.tables.dim_location.read(spark).collect())) == \
        sorted(map(str, run.tables.dim_location.read(spark).collect()))


def test_refresh_ingests_landed_files_first(spark, scratch):
    import json
    import os

    from tarmac.schema import RIDE_COLUMNS
    src = data_dir("sf0.001")
    land = f"{scratch}/landing".replace("file:", "")
    os.makedirs(land, exist_ok=True)
    for name, table in [("bulk_rides", "backfill_rides")] + [(n, n) for n in LOOKUP_TABLES]:
        rows = [r.asDict() for r in spark.read.parquet(f"{src}/{table}.parquet").collect()]
        with open(os.path.join(land, f"{name}.json"), "w") as f:
            json.dump(rows, f)
    config = PipelineConfig(warehouse=f"{scratch}/warehouse", landing_dir=land,
                            messages=MessageSource(format="parquet", path=f"{src}/ride_messages.parquet"))
    run = run_pipeline(spark, config)
    bulk = spark.read.parquet(f"{src}/backfill_rides.parquet")
    staged = run.stg_rides(spark)
    assert staged.count() == bulk.count() + spark.read.parquet(f"{src}/ride_messages.parquet").count()
    assert run.silver_obt(spark).where(F.col("vehicle_make").isNotNull()).count() > 0
    assert run_pipeline(spark, config).stg_rides(spark).count() == staged.count()
    assert set(staged.columns) == set(RIDE_COLUMNS)

"""Queries whose result SQL cannot state exactly: checked by bounds, invariants and round trips."""

from pyspark.sql import functions as F

from tarmac.plans import analytics, inputs, rowwise
from tarmac.streaming import jobs
from tarmac.streaming.pipeline import run_pipeline, table_counts
from tests.conftest import data_dir


def test_distinct_passenger_estimate_within_five_percent(spark):
    d = data_dir("sf0.01")
    est = analytics.approx_distinct_passengers_city_day(spark, d)
    exact = (inputs.rides_table(spark, d)
             .groupBy("pickup_city_id", F.to_date("booking_timestamp").alias("booking_date"))
             .agg(F.count(F.lit(1)).alias("rides_exact"), F.count_distinct("passenger_id").alias("exact")))
    exact = exact.withColumnRenamed("pickup_city_id", "c").withColumnRenamed("booking_date", "b")
    cond = est["pickup_city_id"].eqNullSafe(exact["c"]) & est["booking_date"].eqNullSafe(exact["b"])
    j = est.join(exact, cond, "full").collect()
    assert len(j) == est.count()
    for r in j:
        assert r.rides == r.rides_exact
        assert abs(r.passengers_estimate - r.exact) <= 0.05 * r.exact


def test_fare_quantiles_within_rank_error(spark):
    d = data_dir("sf0.01")
    got = {r.pickup_city_id: r for r in analytics.approx_fare_quantiles_city(spark, d).collect()}
    fares = (inputs.rides_table(spark, d)
             .where((F.col("ride_status_id") == 1) & F.col("pickup_city_id").isNotNull() & F.col("total_fare").isNotNull())
             .groupBy("pickup_city_id").agg(F.sort_array(F.collect_list("total_fare")).alias("v")).collect())
    assert set(got) == {r.pickup_city_id for r in fares}
    for r in fares:
        n = len(r.v)
        g = got[r.pickup_city_id]
        assert g.n == n
        for q, value in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            ranks = [i + 1 for i, x in enumerate(r.v) if x == value]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_preview_takes_input_rows(spark):
    d = data_dir("odd")
    prev = rowwise.preview_rows(spark, d, n=7)
    assert prev.count() == 7
    assert prev.exceptAll(inputs.backfill(spark, d)).count() == 0


def test_processing_time_is_one_value_per_batch(spark):
    df = rowwise.processing_time_stamp(spark, data_dir("sf0.001"))
    stamps = df.select("processed_at").distinct().collect()
    assert len(stamps) == 1 and stamps[0].processed_at is not None
    assert df.count() == inputs.staged(spark, data_dir("sf0.001")).count()


def test_bounded_dedup_keeps_every_ride(spark):
    d = data_dir("sf0.01")
    out = jobs.bounded_state_dedup(spark, d)
    staged = jobs.stage_rides(spark, d)
    assert out.exceptAll(staged).count() == 0
    assert out.select("ride_id").distinct().count() == staged.select("ride_id").distinct().count()


def test_refresh_again_changes_nothing_and_full_refresh_rebuilds(spark):
    d = data_dir("sf0.001")
    first = jobs.config_for(spark, d)
    run1 = run_pipeline(spark, first)
    counts1 = sorted(map(tuple, table_counts(spark, run1).collect()))
    run2 = run_pipeline(spark, first)
    assert run2.layout.root == run1.layout.root
    assert sorted(map(tuple, table_counts(spark, run2).collect())) == counts1
    from dataclasses import replace
    run3 = run_pipeline(spark, replace(first, full_refresh=True))
    assert run3.layout.root != run1.layout.root
    assert sorted(map(tuple, table_counts(spark, run3).collect())) == counts1

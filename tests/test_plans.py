"""Physical plans: lookups broadcast, no Python in the hot path, scans pruned."""

from tarmac.plans import analytics, inputs, obt, quality
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_obt_broadcasts_every_lookup_and_never_shuffles_rides(spark):
    p = plan(obt.silver_obt_from_config(spark, data_dir("sf0.01")))
    assert p.count("BroadcastHashJoin") == 6
    assert "SortMergeJoin" not in p
    assert "Exchange hashpartitioning" not in p
    assert "EvalPython" not in p


def test_reports_stay_in_the_jvm(spark):
    for q in (analytics.city_daily_kpis, analytics.passenger_spend, quality.orphan_lookup_ids):
        assert "EvalPython" not in plan(q(spark, data_dir("sf0.01")))


def test_first_seen_aggregates_partially_before_the_shuffle(spark):
    p = plan(inputs.rides(spark, data_dir("sf0.01")))
    assert "partial_min" in p


def test_scan_reads_only_needed_columns(spark):
    p = plan(quality.topic_offset_coverage(spark, data_dir("sf0.01")))
    read = p.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert read.startswith("struct<") and "key:" not in read and "topic:" not in read and "value:binary" in read


def test_filters_reach_the_scan(spark):
    # deriving rides from the raw tables: the ride_id filter goes below the dedup into the bulk scan,
    # filters on the picked columns stay above it
    assert "PushedFilters: [IsNotNull(ride_id)]" in plan(inputs.rides(spark, data_dir("sf0.01")))
    # reports read the stored first-seen rides, with their own filters pushed into the scan
    p = plan(analytics.passenger_spend(spark, data_dir("sf0.01")))
    assert "IsNotNull(passenger_id)" in p.split("PushedFilters: ", 1)[1].split("]", 1)[0]

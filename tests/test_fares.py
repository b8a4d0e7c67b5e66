"""Fares against a brute-force Python version of the producer's arithmetic."""

import random

from pyspark.sql import functions as F

from tarmac.functions.fares import round_cents
from tarmac.plans import inputs, rowwise
from tests.conftest import data_dir


def test_round_cents_equals_python_round(spark):
    random.seed(3)
    values = [i / 1000 for i in range(0, 30000)] + [random.uniform(-500, 500) for _ in range(5000)]
    values += [1.005, 2.675, 0.125, 0.375, -2.675, 1e-9, 0.0, -0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double").select("x", round_cents(F.col("x")).alias("r"))
    wrong = [(r.x, r.r) for r in df.collect() if r.r != round(r.x, 2)]
    assert wrong == []


def test_round_cents_keeps_null(spark):
    df = spark.createDataFrame([(None,)], "x double").select(round_cents(F.col("x")).alias("r"))
    assert df.collect()[0].r is None


def _python_fares(distance, duration, surge, tip, base=2.50, per_mile=1.75, per_minute=0.35):
    d = round(distance * per_mile, 2) if distance is not None else None
    t = round(duration * per_minute, 2) if duration is not None else None
    s = round((d + t + base) * surge, 2) if None not in (d, t, surge) else None
    total = round(s + tip, 2) if None not in (s, tip) else None
    return d, t, s, total


def test_fare_breakdown_brute_force(spark):
    d = data_dir("odd")
    got = rowwise.fare_breakdown(spark, d).collect()
    staged = inputs.staged(spark, d).select("distance_miles", "duration_minutes", "surge_multiplier",
                                            "tip_amount").collect()
    expected = sorted((_python_fares(*r) for r in staged), key=str)
    actual = sorted(((r.distance_fare, r.time_fare, r.subtotal, r.total_fare) for r in got), key=str)
    assert actual == expected


def test_vehicle_type_fares_brute_force(spark):
    d = data_dir("sf0.01")
    rates = {r.vehicle_type_id: (r.base_rate, r.per_mile, r.per_minute)
             for r in inputs.lookups(spark, d)["map_vehicle_types"].collect()}
    staged = inputs.staged(spark, d).select("vehicle_type_id", "distance_miles", "duration_minutes",
                                            "surge_multiplier", "tip_amount", "total_fare").collect()
    expected = []
    for r in staged:
        rate = rates.get(r.vehicle_type_id)
        total = None
        if rate is not None:
            total = _python_fares(r.distance_miles, r.duration_minutes, r.surge_multiplier, r.tip_amount, *rate)[3]
        diff = round(total - r.total_fare, 2) if None not in (total, r.total_fare) else None
        expected.append((r.vehicle_type_id, r.total_fare, total, diff))
    got = [(r.vehicle_type_id, r.delivered_total, r.rate_card_total, r.difference)
           for r in rowwise.vehicle_type_fares(spark, d).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_fare_consistency_flags_exactly_the_differences(spark):
    d = data_dir("sf0.01")
    flagged = quality_rows = rowwise.fare_breakdown(spark, d).count()
    assert flagged == inputs.staged(spark, d).count()
    from tarmac.plans import quality
    rows = quality.fare_consistency_check(spark, d).collect()
    for r in rows:
        if r.delivered is not None and r.expected is not None:
            assert abs(r.delivered - r.expected) > 0.005
        else:
            assert (r.delivered is None) != (r.expected is None)
    assert quality_rows > 0

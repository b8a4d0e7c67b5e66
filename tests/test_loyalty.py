"""Return chances against what happened, and against last week's rate for everybody."""

import pytest
from pyspark.sql import functions as F

from tarmac.plans import inputs
from tarmac.plans.loyalty import return_chances
from tests.conftest import data_dir

COLUMNS = "ride_id string, passenger_id string, booking_timestamp timestamp"


@pytest.mark.parametrize("start", ["2026-03-25", "2026-04-01", "2026-04-10"])
@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_chances_beat_last_weeks_rate(spark, folder, start):
    rides = inputs.rides_table(spark, data_dir(folder))
    begin = F.lit(start).cast("timestamp")
    weeks = F.floor((F.unix_micros("booking_timestamp") - F.unix_micros(begin)) / (7 * 86_400_000_000))
    booked = rides.where("passenger_id is not null and booking_timestamp is not null").groupBy("passenger_id").agg(
        F.collect_set(weeks).alias("weeks")).collect()
    before = [set(r.weeks) for r in booked if min(r.weeks) < -1]
    rate = sum(-1 in weeks for weeks in before) / len(before)
    expected = {r.passenger_id: 0 in r.weeks for r in booked if min(r.weeks) < 0}

    found = return_chances(rides, start).collect()
    assert {r.passenger_id: r.returned for r in found} == expected and len(found) == len(expected)
    assert all(0 <= r.chance <= 1 for r in found)
    error, plain = (sum((chance - r.returned) ** 2 for chance, r in pairs) for pairs in (
        [(r.chance, r) for r in found], [(rate, r) for r in found]))
    assert error < plain


def test_later_rides_do_not_change_the_chances(spark):
    rides = inputs.rides_table(spark, data_dir("sf0.01"))
    start = "2026-04-01"
    full = {r.passenger_id: r.chance for r in return_chances(rides, start).collect()}
    cut = {r.passenger_id: r.chance for r in return_chances(rides.where(F.col("booking_timestamp") < start), start).collect()}
    assert cut == pytest.approx(full, abs=1e-9)


def test_few_rides_give_chances_too(spark):
    rides = spark.createDataFrame([("1", "a", None), ("2", None, None)], COLUMNS)
    assert return_chances(rides, "2026-04-01").collect() == []
    rides = spark.sql("select '1' as ride_id, 'a' as passenger_id, timestamp'2026-03-31 12:00:00' as booking_timestamp")
    assert [tuple(r) for r in return_chances(rides, "2026-04-01").collect()] == [("a", 0.5, False)]

"""Fleet planning, late rides and people, on rides made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tarmac.plans import demand, inputs, people, quality
from tests.conftest import data_dir


def at(text):
    return dt.datetime.fromisoformat(text)


def test_peaks_at_midnight_at_handovers_and_without_a_city(spark):
    rides = spark.createDataFrame([
        (1, at("2026-04-01 23:50:00"), 20), (1, at("2026-04-01 23:55:00"), 10), (1, at("2026-04-02 08:00:00"), 30),
        (1, at("2026-04-02 08:30:00"), 30), (None, at("2026-04-01 10:00:00.5"), 60), (None, at("2026-04-01 10:00:30"), 60),
        (2, at("2026-04-01 23:00:00"), 60), (2, None, 5),
    ], "pickup_city_id long, pickup_at timestamp, duration_minutes long")
    assert {tuple(r) for r in demand.most_at_once(rides).collect()} == {
        (1, dt.date(2026, 4, 1), 2, 2, at("2026-04-01 23:55:00")),
        (1, dt.date(2026, 4, 2), 4, 2, at("2026-04-02 00:00:00")),
        (None, dt.date(2026, 4, 1), 2, 2, at("2026-04-01 10:00:30")),
        (2, dt.date(2026, 4, 1), 1, 1, at("2026-04-01 23:00:00")),
    }


def test_late_rides_by_first_message_and_never_for_bulk(spark):
    day = at("2026-04-01 12:00:00")
    rides = spark.createDataFrame([(i, day, 10.0) for i in "abcd"] + [("e", None, 1.0)],
                                  "ride_id string, booking_timestamp timestamp, total_fare double")
    deliveries = spark.createDataFrame([
        ("a", "message", at("2026-04-01 23:59:59")), ("a", "message", at("2026-04-09 00:00:00")),
        ("b", "message", at("2026-04-02 00:00:00")), ("c", "message", at("2026-04-04 00:00:00")),
        ("d", "message", at("2026-04-20 00:00:00")), ("d", "bulk", None), ("e", "message", day),
    ], "ride_id string, flow string, sent_at timestamp")
    assert [tuple(r) for r in quality.late_rides(rides, deliveries).collect()] == [
        (dt.date(2026, 4, 1), 4, 2, 20.0, at("2026-04-04 00:00:00"), 3)]


def test_people_are_linked_through_chains_of_contacts(spark):
    rides = spark.createDataFrame([
        ("r5", " Ana@example.com\n", "555-0100"), ("r4", "ana@EXAMPLE.com", None), ("r3", "bo@example.com", "(555) 0100"),
        ("r2", "bo@example.com", "555-0199"), ("r1", None, "5550199"), ("r6", " ", "none"), ("r7", None, None),
    ], "ride_id string, passenger_email string, passenger_phone string")
    found = {r.ride_id: (r.person_id, r.person_rides) for r in people.resolve_people(rides).collect()}
    assert found == {i: ("r1", 5) for i in ("r1", "r2", "r3", "r4", "r5")} | {"r6": ("r6", 1), "r7": ("r7", 1)}


def test_people_match_a_plain_search(spark):
    rides = inputs.rides_table(spark, data_dir("sf0.01")).select("ride_id", "passenger_email", "passenger_phone").collect()
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for r in rides:
        contacts = [(r.passenger_email or "").strip(" \t\r\n").lower(), "".join(c for c in r.passenger_phone or "" if c in "0123456789")]
        for kind, contact in enumerate(contacts):
            if contact:
                parent[root((kind, contact))] = root(r.ride_id)
    members = {}
    for r in rides:
        members.setdefault(root(r.ride_id), []).append(r.ride_id)
    expected = {i: (min(m), len(m)) for m in members.values() for i in m}
    found = people.passenger_identity_resolution(spark, data_dir("sf0.01")).collect()
    assert {r.ride_id: (r.person_id, r.person_rides) for r in found} == expected
    assert len(found) == len(rides)


def test_forecast_beats_the_week_before_and_ignores_later_rides(spark):
    rides = inputs.rides_table(spark, data_dir("sf0.1"))
    start = at("2026-04-20 00:00:00")
    rows = demand.forecast_week(rides, str(start)).collect()
    counts = {(r.c, r.h): r["count"] for r in rides.groupBy(
        F.col("pickup_city_id").alias("c"), F.date_trunc("hour", "booking_timestamp").alias("h")).count().collect()}
    cities = {c for c, h in counts if c is not None and h is not None and h < start}
    assert {(r.pickup_city_id, r.hour_start) for r in rows} == {(c, start + dt.timedelta(hours=i)) for c in cities for i in range(168)}
    assert all(r.actual == counts.get((r.pickup_city_id, r.hour_start), 0) and r.forecast >= 0 for r in rows)
    week = dt.timedelta(days=7)
    naive = sum((counts.get((r.pickup_city_id, r.hour_start - week), 0) - r.actual) ** 2 for r in rows)
    assert sum((r.forecast - r.actual) ** 2 for r in rows) < 0.8 * naive
    earlier = demand.forecast_week(rides.where(F.col("booking_timestamp") < start), str(start)).collect()
    assert {(r.pickup_city_id, r.hour_start): round(r.forecast, 9) for r in earlier} == {
        (r.pickup_city_id, r.hour_start): round(r.forecast, 9) for r in rows}

"""Numbers that arrived as text, in payloads made up for the test."""

import json

from tarmac.plans.repair import repair_rides
from tarmac.plans.staging import decode_messages
from tests.test_staging import RIDE, _messages


def test_numbers_are_read_from_text_and_the_rest_is_named(spark):
    changes = [
        {"distance_miles": "12.3 mi", "driver_rating": " 4,87 ", "rating": "4.9", "duration_minutes": "45"},
        {"booking_timestamp": "pending", "duration_minutes": "45.5", "total_fare": "39.78 mi", "tip_amount": "-1"},
        {"duration_minutes": 45.0, "distance_miles": "7MI", "pickup_city_id": "4,0", "base_fare": "1e3"},
        {"driver_rating": 4.5},
    ]
    payloads = [json.dumps(RIDE | c).encode() for c in changes] + [b"{", None]
    rows = {r.offset: r for r in repair_rides(decode_messages(_messages(spark, payloads))).collect()}
    assert set(rows) == {0, 1, 2}
    a, b, c = rows[0], rows[1], rows[2]
    assert (a.distance_miles, a.driver_rating, a.rating, a.duration_minutes) == (12.3, 4.87, 4, 45)
    assert a.repaired_fields == ["driver_rating", "distance_miles", "duration_minutes", "rating"]
    assert a.unrepaired_fields == [] and a.ride_id == "R-1" and a.total_fare == 39.78
    assert (b.tip_amount, b.duration_minutes, b.total_fare, b.booking_timestamp) == (-1.0, None, None, None)
    assert b.repaired_fields == ["tip_amount"]
    assert b.unrepaired_fields == ["duration_minutes", "booking_timestamp", "total_fare"]
    assert (c.distance_miles, c.pickup_city_id, c.duration_minutes, c.base_fare) == (7.0, 4, None, None)
    assert c.unrepaired_fields == ["duration_minutes", "base_fare"]

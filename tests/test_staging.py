"""Staging rules on small rows built here, odd ones included."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tarmac.plans.staging import decode_messages, stage_bulk, stage_messages
from tarmac.schema import DELIVERED_SCHEMA, ENVELOPE_SCHEMA, RIDE_COLUMNS

# A made-up ride, for the tests only.
RIDE = {
    "ride_id": "R-1", "confirmation_number": "C-1", "passenger_id": "P-1", "driver_id": "D-1", "vehicle_id": "V-1",
    "pickup_location_id": "LP", "dropoff_location_id": "LD", "vehicle_type_id": 1, "vehicle_make_id": 2,
    "payment_method_id": 3, "ride_status_id": 1, "pickup_city_id": 4, "dropoff_city_id": 5,
    "cancellation_reason_id": 4, "passenger_name": "Ana  Ruiz", "passenger_email": "ANA@EXAMPLE.COM",
    "passenger_phone": "555-0100", "driver_name": "Bo", "driver_rating": 4.87, "driver_phone": "555-0101",
    "driver_license": "DL-1", "vehicle_model": "sprinter", "vehicle_color": "Red", "license_plate": "PL-1",
    "pickup_address": "1 First St\nUnit 2", "pickup_latitude": 0.0, "pickup_longitude": 0.0,
    "dropoff_address": "2 Second St", "dropoff_latitude": 1.5, "dropoff_longitude": -1.5,
    "distance_miles": 12.3, "duration_minutes": 45, "booking_timestamp": "2026-04-03T08:15:02.123456",
    "pickup_timestamp": "2026-04-03T08:20:00", "dropoff_timestamp": "2026-04-03T09:05:00",
    "base_fare": 2.5, "distance_fare": 21.53, "time_fare": 15.75, "surge_multiplier": 1.0, "subtotal": 39.78,
    "tip_amount": 0.0, "total_fare": 39.78, "rating": 5,
}


def _messages(spark, payloads):
    rows = [(None, p if p is None else bytearray(p), "rides", 0, i, dt.datetime(2026, 4, 3, 9), 0)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def _stage(spark, payloads):
    return stage_messages(decode_messages(_messages(spark, payloads))).collect()


def enc(obj):
    return json.dumps(obj).encode()


def test_clean_message_keeps_text_and_types(spark):
    [r] = _stage(spark, [enc(RIDE)])
    assert r.ride_id == "R-1" and r.passenger_name == "Ana  Ruiz" and r.pickup_address == "1 First St\nUnit 2"
    assert r.booking_timestamp == dt.datetime(2026, 4, 3, 8, 15, 2, 123456)
    assert r.rating == 5 and r.duration_minutes == 45 and r.driver_rating == 4.87


def test_unparsable_and_null_payloads_give_all_null_rows(spark):
    rows = _stage(spark, [b"healthcheck", enc(RIDE)[:40], None, b"[1, 2]"])
    assert len(rows) == 4
    assert all(all(v is None for v in r) for r in rows)


def test_text_around_or_beside_the_object_is_no_ride(spark):
    from tarmac.plans.quality import quarantine_reason
    ride = enc(RIDE)
    # deliberately malformed payloads, made up for this test
    odd = [ride.replace(b'"', b"'"), ride + b" sent", ride + ride, ride + b"," + ride, ride + b"]", ride + b"}",
           ride[:-1], b"", b"null", b'"text"', b"7"]
    messages = decode_messages(_messages(spark, [*odd, b" \n" + ride + b"\n "]))
    *rows, padded = stage_messages(messages).collect()
    assert all(v is None for r in rows for v in r) and len(rows) == len(odd)
    assert padded.ride_id == "R-1"
    reasons = [r.reason for r in quarantine_reason(messages).orderBy("offset").collect()]
    assert reasons == ["not_json"] * len(odd) + [None]


def test_text_naming_no_number_is_a_bad_field(spark):
    from tarmac.plans.quality import quarantine_reason
    messages = decode_messages(_messages(spark, [enc(dict(RIDE, total_fare=t)) for t in ("NaN", "Infinity", "-INF")]))
    assert [(r.ride_id, r.total_fare) for r in stage_messages(messages).collect()] == [("R-1", None)] * 3
    assert [r.reason for r in quarantine_reason(messages).collect()] == ["bad_field"] * 3


def test_mistyped_missing_and_extra_fields(spark):
    odd = dict(RIDE, distance_miles="12.3 mi", duration_minutes="45", driver_rating="4,87", app_version="9.1",
               device={"os": "x"})
    del odd["vehicle_color"]
    [r] = _stage(spark, [enc(odd)])
    assert r.distance_miles is None and r.duration_minutes is None and r.driver_rating is None
    assert r.vehicle_color is None
    assert r.ride_id == "R-1" and r.total_fare == 39.78


def test_booking_time_zones_and_bad_text(spark):
    times = ["2026-04-03T08:15:02Z", "2026-04-03T10:15:02+02:00", "2026-04-03T08:15:02", "pending",
             "2026-02-30T10:00:00", "2026-04-03", "", "04/03/2026 08:15 AM"]
    rows = _stage(spark, [enc(dict(RIDE, booking_timestamp=t)) for t in times])
    got = [r.booking_timestamp for r in rows]
    at = dt.datetime(2026, 4, 3, 8, 15, 2)
    assert got == [at, at, at, None, None, None, None, None]


def test_rating_is_truncated_in_both_flows(spark):
    [m] = _stage(spark, [enc(dict(RIDE, rating=4.9))])
    assert m.rating == 4
    bulk = spark.createDataFrame([tuple(dict(RIDE, rating=4.9)[c] if c != "rating" else 4.9
                                        for c in RIDE_COLUMNS)], DELIVERED_SCHEMA)
    [b] = stage_bulk(bulk).collect()
    assert b.rating == 4 and b.booking_timestamp == dt.datetime(2026, 4, 3, 8, 15, 2, 123456)


def test_invalid_utf8_becomes_replacement_character(spark):
    raw = decode_messages(_messages(spark, [b"ab\xffcd"])).select("rides").collect()
    assert raw[0].rides == "ab�cd"


def test_copies_stay_separate_rows(spark):
    rows = _stage(spark, [enc(RIDE), enc(RIDE)])
    assert len(rows) == 2 and rows[0] == rows[1]


def test_quarantine_reasons_in_order(spark):
    from tarmac.plans.quality import quarantine_reason
    missing = dict(RIDE)
    del missing["vehicle_color"]
    payloads = [
        None,                                                       # null_value
        b"\xff\xfe{}",                                              # not_json (invalid UTF-8)
        b"healthcheck",                                             # not_json
        b"[1, 2]",                                                  # not_json (not an object)
        enc(dict(RIDE, ride_id="   ")),                             # no_ride_id
        enc({k: v for k, v in RIDE.items() if k != "ride_id"}),     # no_ride_id (absent)
        enc(dict(RIDE, distance_miles="12.3 mi")),                  # bad_field
        enc(dict(RIDE, booking_timestamp="pending")),               # bad_field (not ISO-8601)
        enc(dict(missing, driver_rating="4,87")),                   # bad_field before missing_field
        enc(missing),                                               # missing_field
        enc(dict(RIDE, app_version="9", device={"os": "x"})),       # clean: extra fields allowed
        enc(dict(RIDE, rating=None, cancellation_reason_id=None)),  # clean: JSON nulls are values
    ]
    rows = quarantine_reason(decode_messages(_messages(spark, payloads))).orderBy("offset").collect()
    assert [r.reason for r in rows] == ["null_value", "not_json", "not_json", "not_json", "no_ride_id", "no_ride_id",
                                        "bad_field", "bad_field", "bad_field", "missing_field", None, None]
    assert rows[0].rides is None and rows[2].rides == "healthcheck"

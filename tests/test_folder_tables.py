"""The stored tables when every source table is a folder of files. The rides are made up for the test."""

import json
from datetime import datetime

import pytest

from tarmac.schema import DELIVERED_SCHEMA, ENVELOPE_SCHEMA
from tarmac.streaming import jobs

LOOKUPS = {
    "map_vehicle_makes": "1L as vehicle_make_id, 'Make' as vehicle_make",
    "map_vehicle_types": "1L as vehicle_type_id, 'Type' as vehicle_type, 'Any' as description, 1D as base_rate, "
                         "2D as per_mile, 3D as per_minute",
    "map_ride_statuses": "1L as ride_status_id, 'Completed' as ride_status, true as is_completed",
    "map_payment_methods": "1L as payment_method_id, 'Card' as payment_method, true as is_card, false as requires_auth",
    "map_cities": "1L as city_id, 'City' as city, 'State' as state, 'Region' as region, '2026-01-01T00:00:00' as updated_at",
    "map_cancellation_reasons": "1L as cancellation_reason_id, 'Reason' as cancellation_reason",
}

# rows of each job for two rides sent as messages and one bulk ride: one driver, vehicle and city, three passengers
ROWS = {
    "bounded_state_dedup": 3,
    "dim_booking": 3,
    "city_version_feed": 1,
    "dim_driver": 1,
    "dim_location": 1,
    "dim_passenger": 3,
    "dim_payment": 1,
    "dim_vehicle": 1,
    "driver_latest_rating": 1,
    "fact_rides": 3,
    "fact_star_join": 3,
    "first_seen_rides": 3,
    "hourly_bookings_stream": 1,
    "medallion_refresh": 10,
    "ingest_ride_messages": 2,
    "passenger_contact_history": 3,
    "passenger_latest_upsert": 3,
    "quarantine_bad_messages": 0,
    "stage_rides": 3,
    "silver_obt": 3,
    "table_row_counts": 3,
}


def ride(i):
    known = {"ride_id": f"r{i}", "passenger_id": f"p{i}", "driver_id": "d", "vehicle_id": "v", "payment_method_id": 1,
             "pickup_city_id": 1, "ride_status_id": 1, "booking_timestamp": f"2026-04-01T10:0{i}:00"}
    return {name: known.get(name) for name in DELIVERED_SCHEMA.names}


@pytest.fixture(scope="module")
def folder(spark):
    from tarmac.session import new_workspace
    root = new_workspace(spark, "folders")
    sent = [(None, json.dumps(ride(i)).encode(), "rides", 0, i, datetime(2026, 4, 1), 0) for i in (1, 2)]
    spark.createDataFrame(sent, ENVELOPE_SCHEMA).write.parquet(f"{root}/ride_messages.parquet")
    spark.createDataFrame([tuple(ride(3).values())], DELIVERED_SCHEMA).write.parquet(f"{root}/backfill_rides.parquet")
    for name, columns in LOOKUPS.items():
        spark.sql(f"select {columns}").write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", ROWS)
def test_jobs_read_tables_stored_as_folders(spark, folder, job):
    assert getattr(jobs, job)(spark, folder).count() == ROWS[job]

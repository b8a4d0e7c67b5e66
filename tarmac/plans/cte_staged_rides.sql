-- Staged rides: both flows, every row, with a flow column ('message' or 'bulk').
-- A message is one JSON object read against the 43 ride fields: a value whose JSON type does not
-- convert to the field's type is NULL; a NULL payload or one that is not a JSON object gives 43 NULLs.
-- booking_timestamp is ISO-8601 date-time text, read as UTC, or converted to UTC when it has a zone;
-- rating is truncated toward zero.
msg_text AS (
  SELECT CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS t FROM ride_messages
),
msg_json AS (
  SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j FROM msg_text
),
msg_rides AS (
  SELECT
    CASE WHEN json_type(j, '$.ride_id') = 'VARCHAR' THEN json_extract_string(j, '$.ride_id')
         WHEN json_type(j, '$.ride_id') <> 'NULL' THEN json_extract(j, '$.ride_id')::VARCHAR END AS ride_id,
    CASE WHEN json_type(j, '$.confirmation_number') = 'VARCHAR' THEN json_extract_string(j, '$.confirmation_number')
         WHEN json_type(j, '$.confirmation_number') <> 'NULL' THEN json_extract(j, '$.confirmation_number')::VARCHAR END AS confirmation_number,
    CASE WHEN json_type(j, '$.passenger_id') = 'VARCHAR' THEN json_extract_string(j, '$.passenger_id')
         WHEN json_type(j, '$.passenger_id') <> 'NULL' THEN json_extract(j, '$.passenger_id')::VARCHAR END AS passenger_id,
    CASE WHEN json_type(j, '$.driver_id') = 'VARCHAR' THEN json_extract_string(j, '$.driver_id')
         WHEN json_type(j, '$.driver_id') <> 'NULL' THEN json_extract(j, '$.driver_id')::VARCHAR END AS driver_id,
    CASE WHEN json_type(j, '$.vehicle_id') = 'VARCHAR' THEN json_extract_string(j, '$.vehicle_id')
         WHEN json_type(j, '$.vehicle_id') <> 'NULL' THEN json_extract(j, '$.vehicle_id')::VARCHAR END AS vehicle_id,
    CASE WHEN json_type(j, '$.pickup_location_id') = 'VARCHAR' THEN json_extract_string(j, '$.pickup_location_id')
         WHEN json_type(j, '$.pickup_location_id') <> 'NULL' THEN json_extract(j, '$.pickup_location_id')::VARCHAR END AS pickup_location_id,
    CASE WHEN json_type(j, '$.dropoff_location_id') = 'VARCHAR' THEN json_extract_string(j, '$.dropoff_location_id')
         WHEN json_type(j, '$.dropoff_location_id') <> 'NULL' THEN json_extract(j, '$.dropoff_location_id')::VARCHAR END AS dropoff_location_id,
    CASE WHEN json_type(j, '$.vehicle_type_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.vehicle_type_id')::VARCHAR AS BIGINT) END AS vehicle_type_id,
    CASE WHEN json_type(j, '$.vehicle_make_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.vehicle_make_id')::VARCHAR AS BIGINT) END AS vehicle_make_id,
    CASE WHEN json_type(j, '$.payment_method_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.payment_method_id')::VARCHAR AS BIGINT) END AS payment_method_id,
    CASE WHEN json_type(j, '$.ride_status_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.ride_status_id')::VARCHAR AS BIGINT) END AS ride_status_id,
    CASE WHEN json_type(j, '$.pickup_city_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.pickup_city_id')::VARCHAR AS BIGINT) END AS pickup_city_id,
    CASE WHEN json_type(j, '$.dropoff_city_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.dropoff_city_id')::VARCHAR AS BIGINT) END AS dropoff_city_id,
    CASE WHEN json_type(j, '$.cancellation_reason_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.cancellation_reason_id')::VARCHAR AS BIGINT) END AS cancellation_reason_id,
    CASE WHEN json_type(j, '$.passenger_name') = 'VARCHAR' THEN json_extract_string(j, '$.passenger_name')
         WHEN json_type(j, '$.passenger_name') <> 'NULL' THEN json_extract(j, '$.passenger_name')::VARCHAR END AS passenger_name,
    CASE WHEN json_type(j, '$.passenger_email') = 'VARCHAR' THEN json_extract_string(j, '$.passenger_email')
         WHEN json_type(j, '$.passenger_email') <> 'NULL' THEN json_extract(j, '$.passenger_email')::VARCHAR END AS passenger_email,
    CASE WHEN json_type(j, '$.passenger_phone') = 'VARCHAR' THEN json_extract_string(j, '$.passenger_phone')
         WHEN json_type(j, '$.passenger_phone') <> 'NULL' THEN json_extract(j, '$.passenger_phone')::VARCHAR END AS passenger_phone,
    CASE WHEN json_type(j, '$.driver_name') = 'VARCHAR' THEN json_extract_string(j, '$.driver_name')
         WHEN json_type(j, '$.driver_name') <> 'NULL' THEN json_extract(j, '$.driver_name')::VARCHAR END AS driver_name,
    CASE WHEN json_type(j, '$.driver_rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(j, '$.driver_rating')::VARCHAR AS DOUBLE) END AS driver_rating,
    CASE WHEN json_type(j, '$.driver_phone') = 'VARCHAR' THEN json_extract_string(j, '$.driver_phone')
         WHEN json_type(j, '$.driver_phone') <> 'NULL' THEN json_extract(j, '$.driver_phone')::VARCHAR END AS driver_phone,
    CASE WHEN json_type(j, '$.driver_license') = 'VARCHAR' THEN json_extract_string(j, '$.driver_license')
         WHEN json_type(j, '$.driver_license') <> 'NULL' THEN json_extract(j, '$.driver_license')::VARCHAR END AS driver_license,
    CASE WHEN json_type(j, '$.vehicle_model') = 'VARCHAR' THEN json_extract_string(j, '$.vehicle_model')
         WHEN json_type(j, '$.vehicle_model') <> 'NULL' THEN json_extract(j, '$.vehicle_model')::VARCHAR END AS vehicle_model,
    CASE WHEN json_type(j, '$.vehicle_color') = 'VARCHAR' THEN json_extract_string(j, '$.vehicle_color')
         WHEN json_type(j, '$.vehicle_color') <> 'NULL' THEN json_extract(j, '$.vehicle_color')::VARCHAR END AS vehicle_color,
    CASE WHEN json_type(j, '$.license_plate') = 'VARCHAR' THEN json_extract_string(j, '$.license_plate')
         WHEN json_type(j, '$.license_plate') <> 'NULL' THEN json_extract(j, '$.license_plate')::VARCHAR END AS license_plate,
    CASE WHEN json_type(j, '$.pickup_address') = 'VARCHAR' THEN json_extract_string(j, '$.pickup_address')
         WHEN json_type(j, '$.pickup_address') <> 'NULL' THEN json_extract(j, '$.pickup_address')::VARCHAR END AS pickup_address,
    CASE WHEN json_type(j, '$.pickup_latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(j, '$.pickup_latitude')::VARCHAR AS DOUBLE) END AS pickup_latitude,
    CASE WHEN json_type(j, '$.pickup_longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(j, '$.pickup_longitude')::VARCHAR AS DOUBLE) END AS pickup_longitude,
    CASE WHEN json_type(j, '$.dropoff_address') = 'VARCHAR' THEN json_extract_string(j, '$.dropoff_address')
         WHEN json_type(j, '$.dropoff_address') <> 'NULL' THEN json_extract(j, '$.dropoff_address')::VARCHAR END AS dropoff_address,
    CASE WHEN json_type(j, '$.dropoff_latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(j, '$.dropoff_latitude')::VARCHAR AS DOUBLE) END AS dropoff_latitude,
    CASE WHEN json_type(j, '$.dropoff_longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(j, '$.dropoff_longitude')::VARCHAR AS DOUBLE) END AS dropoff_longitude,
    CASE WHEN json_type(j, '$.distance_miles') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(j, '$.distance_miles')::VARCHAR AS DOUBLE) END AS distance_miles,
    CASE WHEN json_type(j, '$.duration_minutes') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.duration_minutes')::VARCHAR AS BIGINT) END AS duration_minutes,
    CASE WHEN json_type(j, '$.booking_timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.booking_timestamp')
         WHEN json_type(j, '$.booking_timestamp') <> 'NULL' THEN json_extract(j, '$.booking_timestamp')::VARCHAR END AS booking_text,
    CASE WHEN json_type(j, '$.pickup_timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.pickup_timestamp')
         WHEN json_type(j, '$.pickup_timestamp') <> 'NULL' THEN json_extract(j, '$.pickup_timestamp')::VARCHAR END AS pickup_timestamp,
    CASE WHEN json_type(j, '$.dropoff_timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.dropoff_timestamp')
         WHEN json_type(j, '$.dropoff_timestamp') <> 'NULL' THEN json_extract(j, '$.dropoff_timestamp')::VARCHAR END AS dropoff_timestamp,
    CASE WHEN json_type(j, '$.base_fare') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(j, '$.base_fare')::VARCHAR AS DOUBLE) END AS base_fare,
    CASE WHEN json_type(j, '$.distance_fare') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(j, '$.distance_fare')::VARCHAR AS DOUBLE) END AS distance_fare,
    CASE WHEN json_type(j, '$.time_fare') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(j, '$.time_fare')::VARCHAR AS DOUBLE) END AS time_fare,
    CASE WHEN json_type(j, '$.surge_multiplier') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(j, '$.surge_multiplier')::VARCHAR AS DOUBLE) END AS surge_multiplier,
    CASE WHEN json_type(j, '$.subtotal') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(j, '$.subtotal')::VARCHAR AS DOUBLE) END AS subtotal,
    CASE WHEN json_type(j, '$.tip_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(j, '$.tip_amount')::VARCHAR AS DOUBLE) END AS tip_amount,
    CASE WHEN json_type(j, '$.total_fare') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(j, '$.total_fare')::VARCHAR AS DOUBLE) END AS total_fare,
    CASE WHEN json_type(j, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(j, '$.rating')::VARCHAR AS DOUBLE) END AS rating_raw,
    'message' AS flow
  FROM msg_json
),
bulk_rides_raw AS (
  SELECT
    ride_id,
    confirmation_number,
    passenger_id,
    driver_id,
    vehicle_id,
    pickup_location_id,
    dropoff_location_id,
    vehicle_type_id,
    vehicle_make_id,
    payment_method_id,
    ride_status_id,
    pickup_city_id,
    dropoff_city_id,
    cancellation_reason_id,
    passenger_name,
    passenger_email,
    passenger_phone,
    driver_name,
    driver_rating,
    driver_phone,
    driver_license,
    vehicle_model,
    vehicle_color,
    license_plate,
    pickup_address,
    pickup_latitude,
    pickup_longitude,
    dropoff_address,
    dropoff_latitude,
    dropoff_longitude,
    distance_miles,
    duration_minutes,
    CAST(booking_timestamp AS VARCHAR) AS booking_text,
    pickup_timestamp,
    dropoff_timestamp,
    base_fare,
    distance_fare,
    time_fare,
    surge_multiplier,
    subtotal,
    tip_amount,
    total_fare,
    CAST(rating AS DOUBLE) AS rating_raw,
    'bulk' AS flow
  FROM backfill_rides
),
staged AS (
  SELECT
    ride_id,
    confirmation_number,
    passenger_id,
    driver_id,
    vehicle_id,
    pickup_location_id,
    dropoff_location_id,
    vehicle_type_id,
    vehicle_make_id,
    payment_method_id,
    ride_status_id,
    pickup_city_id,
    dropoff_city_id,
    cancellation_reason_id,
    passenger_name,
    passenger_email,
    passenger_phone,
    driver_name,
    driver_rating,
    driver_phone,
    driver_license,
    vehicle_model,
    vehicle_color,
    license_plate,
    pickup_address,
    pickup_latitude,
    pickup_longitude,
    dropoff_address,
    dropoff_latitude,
    dropoff_longitude,
    distance_miles,
    duration_minutes,
    CASE WHEN regexp_full_match(booking_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?')
         THEN CASE WHEN regexp_matches(booking_text, '(Z|[+-][0-9]{2}:?[0-9]{2})$')
                   THEN TRY_CAST(booking_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                   ELSE TRY_CAST(booking_text AS TIMESTAMP) END END AS booking_timestamp,
    pickup_timestamp,
    dropoff_timestamp,
    base_fare,
    distance_fare,
    time_fare,
    surge_multiplier,
    subtotal,
    tip_amount,
    total_fare,
    CAST(trunc(rating_raw) AS BIGINT) AS rating,
    flow
  FROM (SELECT * FROM msg_rides UNION ALL SELECT * FROM bulk_rides_raw)
)

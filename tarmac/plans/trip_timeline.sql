SELECT ride_id, pickup_at, pickup_at + to_minutes(duration_minutes) AS dropoff_at,
  (epoch_us(pickup_at) - epoch_us(booking_timestamp)) / 60000000.0 AS lead_minutes,
  CASE WHEN regexp_full_match(dropoff_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(dropoff_timestamp AS TIMESTAMP) END = pickup_at + to_minutes(duration_minutes) AS dropoff_matches
FROM (SELECT *, CASE WHEN regexp_full_match(pickup_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(pickup_timestamp AS TIMESTAMP) END AS pickup_at FROM staged)

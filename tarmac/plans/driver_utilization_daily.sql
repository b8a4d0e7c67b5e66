SELECT driver_id, pickup_date, rides, busy_minutes, first_pickup, last_dropoff, span_minutes,
  CASE WHEN span_minutes > 0 THEN busy_minutes / span_minutes END AS utilization
FROM (
  SELECT driver_id, pickup_date, rides, busy_minutes, first_pickup, last_dropoff,
    (epoch_us(last_dropoff) - epoch_us(first_pickup)) / 60000000.0 AS span_minutes
  FROM (
    SELECT driver_id, CAST(pickup_at AS DATE) AS pickup_date, count(*) AS rides,
      CAST(coalesce(sum(duration_minutes) FILTER (WHERE ride_status_id = 1), 0) AS BIGINT) AS busy_minutes,
      min(pickup_at) AS first_pickup, max(pickup_at + to_minutes(duration_minutes)) AS last_dropoff
    FROM (SELECT driver_id, ride_status_id, duration_minutes,
            CASE WHEN regexp_full_match(pickup_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                 THEN TRY_CAST(pickup_timestamp AS TIMESTAMP) END AS pickup_at
          FROM rides)
    WHERE driver_id IS NOT NULL AND pickup_at IS NOT NULL
    GROUP BY 1, 2))

SELECT driver_id, count(*) AS rides, count(gap) AS gaps, avg(gap) FILTER (WHERE gap >= 0) AS avg_gap_minutes,
  max(gap) FILTER (WHERE gap >= 0) AS max_gap_minutes,
  count(*) FILTER (WHERE gap < 0) AS overlaps
FROM (
  SELECT driver_id,
    (epoch_us(lead(pickup_at) OVER (PARTITION BY driver_id ORDER BY pickup_at, ride_id))
      - epoch_us(pickup_at + to_minutes(duration_minutes))) / 60000000.0 AS gap
  FROM (SELECT driver_id, ride_id, duration_minutes,
          CASE WHEN regexp_full_match(pickup_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
               THEN TRY_CAST(pickup_timestamp AS TIMESTAMP) END AS pickup_at
        FROM rides WHERE ride_status_id = 1)
  WHERE driver_id IS NOT NULL AND pickup_at IS NOT NULL AND duration_minutes IS NOT NULL)
GROUP BY 1

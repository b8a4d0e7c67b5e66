WITH trips AS (
  SELECT *, CASE WHEN regexp_full_match(pickup_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
    THEN TRY_CAST(pickup_timestamp AS TIMESTAMP) END AS pickup_at
  FROM rides WHERE ride_id IS NOT NULL AND ride_status_id = 1
), hourly AS (
  SELECT *, len(list(DISTINCT passenger_id) FILTER (passenger_id IS NOT NULL)
    OVER (PARTITION BY pickup_city_id, dropoff_city_id, date_trunc('hour', pickup_at))) AS n
  FROM trips WHERE pickup_at IS NOT NULL
), daily AS (
  SELECT * REPLACE (len(list(DISTINCT passenger_id) FILTER (passenger_id IS NOT NULL)
    OVER (PARTITION BY pickup_city_id, dropoff_city_id, date_trunc('day', pickup_at))) AS n)
  FROM hourly WHERE coalesce(n, 0) < 5
), monthly AS (
  SELECT * REPLACE (len(list(DISTINCT passenger_id) FILTER (passenger_id IS NOT NULL)
    OVER (PARTITION BY pickup_city_id, dropoff_city_id, date_trunc('month', pickup_at))) AS n)
  FROM daily WHERE coalesce(n, 0) < 5
), released AS (
  SELECT *, 'hour' AS level FROM hourly WHERE n >= 5
  UNION ALL SELECT *, 'day' FROM daily WHERE n >= 5
  UNION ALL SELECT *, 'month' FROM monthly WHERE n >= 5
)
SELECT pickup_city_id, dropoff_city_id, level, CAST(date_trunc(level, pickup_at) AS TIMESTAMP) AS period_start,
  CAST(round(distance_miles) AS BIGINT) AS distance_miles, CAST(round(total_fare) AS BIGINT) AS total_fare
FROM released

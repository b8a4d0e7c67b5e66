WITH trips AS (
  SELECT pickup_city_id, CAST(pickup_timestamp AS TIMESTAMP) AS pickup_at,
    CAST(pickup_timestamp AS TIMESTAMP) + duration_minutes * INTERVAL 1 MINUTE AS dropoff_at
  FROM (SELECT * FROM rides WHERE ride_status_id = 1 AND duration_minutes > 0
        AND regexp_full_match(pickup_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?'))
), parts AS (
  SELECT pickup_city_id, CAST(d AS DATE) AS ride_date, greatest(pickup_at, d) AS from_at, dropoff_at
  FROM (SELECT *, unnest(range(date_trunc('day', pickup_at), dropoff_at, INTERVAL 1 DAY)) AS d FROM trips)
), levels AS (
  SELECT a.pickup_city_id, a.ride_date, a.from_at, count(*) AS under_way
  FROM (SELECT DISTINCT pickup_city_id, ride_date, from_at FROM parts) a JOIN parts b
    ON a.pickup_city_id IS NOT DISTINCT FROM b.pickup_city_id AND a.ride_date = b.ride_date
    AND b.from_at <= a.from_at AND b.dropoff_at > a.from_at
  GROUP BY ALL
), peaks AS (
  SELECT *, row_number() OVER (PARTITION BY pickup_city_id, ride_date ORDER BY under_way DESC, from_at) AS place FROM levels
), counts AS (
  SELECT pickup_city_id, ride_date, count(*) AS n FROM parts GROUP BY ALL
)
SELECT p.pickup_city_id, p.ride_date, c.n AS rides, under_way AS peak_rides, from_at AS peak_at
FROM peaks p JOIN counts c ON p.pickup_city_id IS NOT DISTINCT FROM c.pickup_city_id AND p.ride_date = c.ride_date
WHERE place = 1

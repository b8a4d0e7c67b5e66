WITH known AS (
  SELECT *, CASE WHEN regexp_full_match(pickup_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
    THEN TRY_CAST(pickup_timestamp AS TIMESTAMP) END + to_minutes(duration_minutes) AS dropoff_at
  FROM rides WHERE ride_id IS NOT NULL AND booking_timestamp IS NOT NULL
), passengers AS (
  SELECT a.ride_id, count(*) AS n FROM known a JOIN known b ON a.passenger_id = b.passenger_id AND a.ride_id <> b.ride_id
    AND b.booking_timestamp < a.booking_timestamp AND b.booking_timestamp >= a.booking_timestamp - INTERVAL 720 HOUR
  GROUP BY ALL
), cities AS (
  SELECT a.ride_id, count(*) AS n FROM known a JOIN known b ON a.pickup_city_id = b.pickup_city_id AND a.ride_id <> b.ride_id
    AND b.booking_timestamp < a.booking_timestamp AND b.booking_timestamp >= a.booking_timestamp - INTERVAL 1 HOUR
  GROUP BY ALL
), drivers AS (
  SELECT a.ride_id, count(*) AS n, count(*) FILTER (b.ride_status_id = 2) AS cancelled, avg(b.rating) AS rating
  FROM known a JOIN known b ON a.driver_id = b.driver_id AND a.ride_id <> b.ride_id
    AND b.dropoff_at < a.booking_timestamp AND b.dropoff_at >= a.booking_timestamp - INTERVAL 720 HOUR
  GROUP BY ALL
)
SELECT k.ride_id, k.booking_timestamp, coalesce(p.n, 0) AS passenger_rides_30d, coalesce(c.n, 0) AS city_rides_1h,
  coalesce(d.n, 0) AS driver_rides_30d, coalesce(d.cancelled, 0) AS driver_cancelled_30d, d.rating AS driver_rating_30d
FROM known k LEFT JOIN passengers p USING (ride_id) LEFT JOIN cities c USING (ride_id) LEFT JOIN drivers d USING (ride_id)

SELECT pickup_city_id, CAST(rank AS INTEGER) AS rank, driver_id, completed_rides, fare_total FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_city_id ORDER BY completed_rides DESC, driver_id ASC) AS rank FROM (
    SELECT pickup_city_id, driver_id, count(*) AS completed_rides, sum(total_fare) AS fare_total
    FROM rides WHERE ride_status_id = 1 AND pickup_city_id IS NOT NULL AND driver_id IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10

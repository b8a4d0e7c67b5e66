SELECT date_trunc('hour', booking_timestamp) AS window_start, pickup_city_id, count(*) AS rides,
  count(*) FILTER (WHERE ride_status_id = 1) AS completed, sum(total_fare) AS fare_total
FROM rides WHERE booking_timestamp IS NOT NULL GROUP BY 1, 2

SELECT pickup_city_id, CAST(booking_timestamp AS DATE) AS booking_date, count(*) AS rides,
  count(*) FILTER (WHERE ride_status_id = 1) AS completed, count(*) FILTER (WHERE ride_status_id = 2) AS cancelled,
  sum(total_fare) AS fare_total, sum(tip_amount) AS tip_total, avg(distance_miles) AS avg_distance
FROM rides GROUP BY 1, 2

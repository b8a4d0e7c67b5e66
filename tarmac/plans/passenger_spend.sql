SELECT passenger_id, count(*) AS rides, count(*) FILTER (WHERE ride_status_id = 1) AS completed,
  sum(total_fare) FILTER (WHERE ride_status_id = 1) AS spend, min(booking_timestamp) AS first_booking,
  max(booking_timestamp) AS last_booking, avg(rating) AS avg_rating
FROM rides WHERE passenger_id IS NOT NULL GROUP BY 1

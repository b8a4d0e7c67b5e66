SELECT driver_id, CAST(booking_timestamp AS DATE) AS booking_date, count(*) AS rides,
  count(*) FILTER (WHERE ride_status_id = 1) AS completed,
  sum(subtotal) FILTER (WHERE ride_status_id = 1) AS fares,
  sum(tip_amount) FILTER (WHERE ride_status_id = 1) AS tips
FROM rides WHERE driver_id IS NOT NULL GROUP BY 1, 2

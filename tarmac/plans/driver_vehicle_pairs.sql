SELECT driver_id, vehicle_id, count(*) AS rides, min(booking_timestamp) AS first_booking, max(booking_timestamp) AS last_booking
FROM rides WHERE driver_id IS NOT NULL AND vehicle_id IS NOT NULL GROUP BY 1, 2

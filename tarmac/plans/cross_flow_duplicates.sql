SELECT ride_id, sum(m) AS message_rows, sum(b) AS bulk_rows, bool_or(m > 0 AND b > 0) AS identical FROM (
  SELECT ride_id, confirmation_number, passenger_id, driver_id, vehicle_id, pickup_location_id, dropoff_location_id, vehicle_type_id, vehicle_make_id, payment_method_id, ride_status_id, pickup_city_id, dropoff_city_id, cancellation_reason_id, passenger_name, passenger_email, passenger_phone, driver_name, driver_rating, driver_phone, driver_license, vehicle_model, vehicle_color, license_plate, pickup_address, pickup_latitude, pickup_longitude, dropoff_address, dropoff_latitude, dropoff_longitude, distance_miles, duration_minutes, booking_timestamp, pickup_timestamp, dropoff_timestamp, base_fare, distance_fare, time_fare, surge_multiplier, subtotal, tip_amount, total_fare, rating, count(*) FILTER (WHERE flow = 'message') AS m, count(*) FILTER (WHERE flow = 'bulk') AS b
  FROM staged WHERE ride_id IS NOT NULL GROUP BY ALL)
GROUP BY ride_id HAVING sum(m) > 0 AND sum(b) > 0

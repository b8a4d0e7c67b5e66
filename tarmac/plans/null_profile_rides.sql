SELECT column_name, null_rows, _rows AS rows FROM (UNPIVOT (SELECT count(*) AS _rows, count(*) FILTER (WHERE ride_id IS NULL) AS ride_id, count(*) FILTER (WHERE confirmation_number IS NULL) AS confirmation_number, count(*) FILTER (WHERE passenger_id IS NULL) AS passenger_id, count(*) FILTER (WHERE driver_id IS NULL) AS driver_id, count(*) FILTER (WHERE vehicle_id IS NULL) AS vehicle_id, count(*) FILTER (WHERE pickup_location_id IS NULL) AS pickup_location_id, count(*) FILTER (WHERE dropoff_location_id IS NULL) AS dropoff_location_id, count(*) FILTER (WHERE vehicle_type_id IS NULL) AS vehicle_type_id, count(*) FILTER (WHERE vehicle_make_id IS NULL) AS vehicle_make_id, count(*) FILTER (WHERE payment_method_id IS NULL) AS payment_method_id, count(*) FILTER (WHERE ride_status_id IS NULL) AS ride_status_id, count(*) FILTER (WHERE pickup_city_id IS NULL) AS pickup_city_id, count(*) FILTER (WHERE dropoff_city_id IS NULL) AS dropoff_city_id, count(*) FILTER (WHERE cancellation_reason_id IS NULL) AS cancellation_reason_id, count(*) FILTER (WHERE passenger_name IS NULL) AS passenger_name, count(*) FILTER (WHERE passenger_email IS NULL) AS passenger_email, count(*) FILTER (WHERE passenger_phone IS NULL) AS passenger_phone, count(*) FILTER (WHERE driver_name IS NULL) AS driver_name, count(*) FILTER (WHERE driver_rating IS NULL) AS driver_rating, count(*) FILTER (WHERE driver_phone IS NULL) AS driver_phone, count(*) FILTER (WHERE driver_license IS NULL) AS driver_license, count(*) FILTER (WHERE vehicle_model IS NULL) AS vehicle_model, count(*) FILTER (WHERE vehicle_color IS NULL) AS vehicle_color, count(*) FILTER (WHERE license_plate IS NULL) AS license_plate, count(*) FILTER (WHERE pickup_address IS NULL) AS pickup_address, count(*) FILTER (WHERE pickup_latitude IS NULL) AS pickup_latitude, count(*) FILTER (WHERE pickup_longitude IS NULL) AS pickup_longitude, count(*) FILTER (WHERE dropoff_address IS NULL) AS dropoff_address, count(*) FILTER (WHERE dropoff_latitude IS NULL) AS dropoff_latitude, count(*) FILTER (WHERE dropoff_longitude IS NULL) AS dropoff_longitude, count(*) FILTER (WHERE distance_miles IS NULL) AS distance_miles, count(*) FILTER (WHERE duration_minutes IS NULL) AS duration_minutes, count(*) FILTER (WHERE booking_timestamp IS NULL) AS booking_timestamp, count(*) FILTER (WHERE pickup_timestamp IS NULL) AS pickup_timestamp, count(*) FILTER (WHERE dropoff_timestamp IS NULL) AS dropoff_timestamp, count(*) FILTER (WHERE base_fare IS NULL) AS base_fare, count(*) FILTER (WHERE distance_fare IS NULL) AS distance_fare, count(*) FILTER (WHERE time_fare IS NULL) AS time_fare, count(*) FILTER (WHERE surge_multiplier IS NULL) AS surge_multiplier, count(*) FILTER (WHERE subtotal IS NULL) AS subtotal, count(*) FILTER (WHERE tip_amount IS NULL) AS tip_amount, count(*) FILTER (WHERE total_fare IS NULL) AS total_fare, count(*) FILTER (WHERE rating IS NULL) AS rating FROM staged) ON COLUMNS(* EXCLUDE (_rows)) INTO NAME column_name VALUE null_rows)

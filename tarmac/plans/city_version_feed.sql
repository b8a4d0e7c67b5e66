WITH obt AS (SELECT s.ride_id, s.confirmation_number, s.passenger_id, s.driver_id, s.vehicle_id, s.pickup_location_id, s.dropoff_location_id, s.vehicle_type_id, s.vehicle_make_id, s.payment_method_id, s.ride_status_id, s.pickup_city_id, s.dropoff_city_id, s.cancellation_reason_id, s.passenger_name, s.passenger_email, s.passenger_phone, s.driver_name, s.driver_rating, s.driver_phone, s.driver_license, s.vehicle_model, s.vehicle_color, s.license_plate, s.pickup_address, s.pickup_latitude, s.pickup_longitude, s.dropoff_address, s.dropoff_latitude, s.dropoff_longitude, s.distance_miles, s.duration_minutes, s.booking_timestamp, s.pickup_timestamp, s.dropoff_timestamp, s.base_fare, s.distance_fare, s.time_fare, s.surge_multiplier, s.subtotal, s.tip_amount, s.total_fare, s.rating, mk.vehicle_make, vt.vehicle_type, vt.description, vt.base_rate, vt.per_mile, vt.per_minute,
    rs.ride_status, pm.payment_method, pm.is_card, pm.requires_auth,
    c.city AS pickup_city, c.state, c.region, c.updated_at AS city_updated_at, cr.cancellation_reason
  FROM staged s
  LEFT JOIN map_vehicle_makes mk ON s.vehicle_make_id = mk.vehicle_make_id
  LEFT JOIN map_vehicle_types vt ON s.vehicle_type_id = vt.vehicle_type_id
  LEFT JOIN map_ride_statuses rs ON s.ride_status_id = rs.ride_status_id
  LEFT JOIN map_payment_methods pm ON s.payment_method_id = pm.payment_method_id
  LEFT JOIN map_cities c ON s.pickup_city_id = c.city_id
  LEFT JOIN map_cancellation_reasons cr ON s.cancellation_reason_id = cr.cancellation_reason_id)
SELECT pickup_city_id, city_updated_at, pickup_city, region, state FROM (SELECT *, row_number() OVER (PARTITION BY pickup_city_id, city_updated_at ORDER BY booking_timestamp ASC NULLS LAST, ride_id ASC NULLS LAST, pickup_city ASC NULLS LAST, region ASC NULLS LAST, state ASC NULLS LAST) AS _rn FROM obt) WHERE _rn = 1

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
SELECT o.ride_id, mk.id AS vehicle_make_id, vt.id AS vehicle_type_id, pm.id AS payment_method_id, rs.id AS ride_status_id,
  c.id AS pickup_city_id, cr.id AS cancellation_reason_id
FROM obt o
LEFT JOIN (SELECT vehicle_make AS label, min(vehicle_make_id) AS id FROM map_vehicle_makes GROUP BY 1) mk ON o.vehicle_make = mk.label
LEFT JOIN (SELECT vehicle_type AS label, min(vehicle_type_id) AS id FROM map_vehicle_types GROUP BY 1) vt ON o.vehicle_type = vt.label
LEFT JOIN (SELECT payment_method AS label, min(payment_method_id) AS id FROM map_payment_methods GROUP BY 1) pm ON o.payment_method = pm.label
LEFT JOIN (SELECT ride_status AS label, min(ride_status_id) AS id FROM map_ride_statuses GROUP BY 1) rs ON o.ride_status = rs.label
LEFT JOIN (SELECT city AS label, min(city_id) AS id FROM map_cities GROUP BY 1) c ON o.pickup_city = c.label
LEFT JOIN (SELECT cancellation_reason AS label, min(cancellation_reason_id) AS id FROM map_cancellation_reasons GROUP BY 1) cr
  ON o.cancellation_reason IS NOT DISTINCT FROM cr.label

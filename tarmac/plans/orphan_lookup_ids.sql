SELECT 'vehicle_make_id' AS column_name, s.vehicle_make_id AS id, count(*) AS staged_rows FROM staged s
WHERE NOT EXISTS (SELECT 1 FROM map_vehicle_makes l WHERE l.vehicle_make_id = s.vehicle_make_id) GROUP BY 1, 2
UNION ALL
SELECT 'vehicle_type_id' AS column_name, s.vehicle_type_id AS id, count(*) AS staged_rows FROM staged s
WHERE NOT EXISTS (SELECT 1 FROM map_vehicle_types l WHERE l.vehicle_type_id = s.vehicle_type_id) GROUP BY 1, 2
UNION ALL
SELECT 'ride_status_id' AS column_name, s.ride_status_id AS id, count(*) AS staged_rows FROM staged s
WHERE NOT EXISTS (SELECT 1 FROM map_ride_statuses l WHERE l.ride_status_id = s.ride_status_id) GROUP BY 1, 2
UNION ALL
SELECT 'payment_method_id' AS column_name, s.payment_method_id AS id, count(*) AS staged_rows FROM staged s
WHERE NOT EXISTS (SELECT 1 FROM map_payment_methods l WHERE l.payment_method_id = s.payment_method_id) GROUP BY 1, 2
UNION ALL
SELECT 'pickup_city_id' AS column_name, s.pickup_city_id AS id, count(*) AS staged_rows FROM staged s
WHERE NOT EXISTS (SELECT 1 FROM map_cities l WHERE l.city_id = s.pickup_city_id) GROUP BY 1, 2
UNION ALL
SELECT 'cancellation_reason_id' AS column_name, s.cancellation_reason_id AS id, count(*) AS staged_rows FROM staged s
WHERE NOT EXISTS (SELECT 1 FROM map_cancellation_reasons l WHERE l.cancellation_reason_id = s.cancellation_reason_id) GROUP BY 1, 2

SELECT 'map_vehicle_makes' AS lookup, CAST(vehicle_make_id AS BIGINT) AS id, sum(n) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM map_vehicle_makes GROUP BY ALL) GROUP BY 1, 2 HAVING sum(n) >= 2
UNION ALL
SELECT 'map_vehicle_types' AS lookup, CAST(vehicle_type_id AS BIGINT) AS id, sum(n) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM map_vehicle_types GROUP BY ALL) GROUP BY 1, 2 HAVING sum(n) >= 2
UNION ALL
SELECT 'map_ride_statuses' AS lookup, CAST(ride_status_id AS BIGINT) AS id, sum(n) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM map_ride_statuses GROUP BY ALL) GROUP BY 1, 2 HAVING sum(n) >= 2
UNION ALL
SELECT 'map_payment_methods' AS lookup, CAST(payment_method_id AS BIGINT) AS id, sum(n) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM map_payment_methods GROUP BY ALL) GROUP BY 1, 2 HAVING sum(n) >= 2
UNION ALL
SELECT 'map_cities' AS lookup, CAST(city_id AS BIGINT) AS id, sum(n) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM map_cities GROUP BY ALL) GROUP BY 1, 2 HAVING sum(n) >= 2
UNION ALL
SELECT 'map_cancellation_reasons' AS lookup, CAST(cancellation_reason_id AS BIGINT) AS id, sum(n) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM map_cancellation_reasons GROUP BY ALL) GROUP BY 1, 2 HAVING sum(n) >= 2

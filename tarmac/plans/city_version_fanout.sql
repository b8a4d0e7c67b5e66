WITH obt AS (
  SELECT s.pickup_city_id FROM staged s LEFT JOIN map_cities c ON s.pickup_city_id = c.city_id
)
SELECT r.pickup_city_id, r.staged_rows, o.obt_rows, coalesce(l.lookup_rows, 0) AS lookup_rows
FROM (SELECT pickup_city_id, count(*) AS staged_rows FROM staged GROUP BY 1) r
JOIN (SELECT pickup_city_id, count(*) AS obt_rows FROM obt GROUP BY 1) o ON r.pickup_city_id IS NOT DISTINCT FROM o.pickup_city_id
LEFT JOIN (SELECT city_id, count(*) AS lookup_rows FROM map_cities GROUP BY 1) l ON r.pickup_city_id = l.city_id

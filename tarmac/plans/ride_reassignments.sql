SELECT ride_id, count(DISTINCT driver_id) AS drivers, list_sort(list(DISTINCT driver_id) FILTER (WHERE driver_id IS NOT NULL)) AS driver_ids,
  count(DISTINCT vehicle_id) AS vehicles
FROM staged WHERE ride_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT driver_id) >= 2

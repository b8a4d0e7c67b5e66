SELECT pickup_city_id, dropoff_city_id, count(*) AS rides, avg(distance_miles) AS avg_distance, avg(total_fare) AS avg_fare
FROM rides GROUP BY 1, 2

SELECT driver_id, count(*) AS rides, count(rating) AS rated_rides, avg(rating) AS avg_rating,
  min(driver_rating) AS min_driver_rating, max(driver_rating) AS max_driver_rating
FROM rides WHERE driver_id IS NOT NULL GROUP BY 1

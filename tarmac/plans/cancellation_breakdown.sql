SELECT pickup_city_id, cancellation_reason_id, cancelled, cancelled / city_rides AS city_share FROM (
  SELECT pickup_city_id, cancellation_reason_id, count(*) FILTER (WHERE ride_status_id = 2) AS cancelled,
    sum(count(*)) OVER (PARTITION BY pickup_city_id) AS city_rides
  FROM rides GROUP BY 1, 2) WHERE cancelled > 0

WITH sent AS (
  SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN json_extract_string(t, '$.ride_id') END AS ride_id, sent_at
  FROM (SELECT decode(value) AS t, "timestamp" AT TIME ZONE 'UTC' AS sent_at FROM ride_messages WHERE value IS NOT NULL)
), arrivals AS (
  SELECT ride_id, min(sent_at) AS arrived FROM sent WHERE ride_id NOT IN (
    SELECT ride_id FROM backfill_rides WHERE ride_id IS NOT NULL) GROUP BY 1
), delays AS (
  SELECT CAST(booking_timestamp AS DATE) AS booking_date, total_fare, arrived,
    CASE WHEN arrived >= CAST(booking_timestamp AS DATE) + INTERVAL 1 DAY
         THEN CAST(arrived AS DATE) - CAST(booking_timestamp AS DATE) ELSE 0 END AS days
  FROM rides LEFT JOIN arrivals USING (ride_id) WHERE booking_timestamp IS NOT NULL
)
SELECT booking_date, count(*) AS rides, count(*) FILTER (WHERE days > 0) AS late_rides,
  sum(total_fare) FILTER (WHERE days > 0) AS late_fares, max(arrived) FILTER (WHERE days > 0) AS last_arrival,
  CAST(quantile_disc(days, 0.99) AS INTEGER) AS days_to_99_percent
FROM delays GROUP BY 1

SELECT driver_id, count(*) AS active_days, min(day) AS first_day, max(day) AS last_day,
  CAST(max(streak) AS INTEGER) AS longest_streak FROM (
  SELECT driver_id, day, count(*) OVER (PARTITION BY driver_id, island) AS streak FROM (
    SELECT driver_id, day, day - CAST(row_number() OVER (PARTITION BY driver_id ORDER BY day) AS INTEGER) AS island FROM (
      SELECT DISTINCT driver_id, CAST(booking_timestamp AS DATE) AS day FROM rides
      WHERE driver_id IS NOT NULL AND booking_timestamp IS NOT NULL)))
GROUP BY 1

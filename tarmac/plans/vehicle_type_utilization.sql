SELECT vehicle_type_id, CAST(booking_timestamp AS DATE) AS booking_date, count(*) AS rides,
  count(DISTINCT vehicle_id) AS vehicles, CAST(coalesce(sum(duration_minutes) FILTER (WHERE ride_status_id = 1), 0) AS BIGINT) AS minutes
FROM rides GROUP BY 1, 2

SELECT w.cohort_week, CAST(date_diff('day', w.cohort_week, w.week) / 7 AS INTEGER) AS week_offset,
  s.cohort_size, count(*) AS active
FROM (SELECT p.passenger_id, p.week, c.cohort_week FROM
        (SELECT DISTINCT passenger_id, CAST(date_trunc('week', booking_timestamp) AS DATE) AS week FROM rides
         WHERE passenger_id IS NOT NULL AND booking_timestamp IS NOT NULL) p
      JOIN (SELECT passenger_id, min(CAST(date_trunc('week', booking_timestamp) AS DATE)) AS cohort_week FROM rides
            WHERE passenger_id IS NOT NULL AND booking_timestamp IS NOT NULL GROUP BY 1) c USING (passenger_id)) w
JOIN (SELECT cohort_week, count(*) AS cohort_size FROM
        (SELECT passenger_id, min(CAST(date_trunc('week', booking_timestamp) AS DATE)) AS cohort_week FROM rides
         WHERE passenger_id IS NOT NULL AND booking_timestamp IS NOT NULL GROUP BY 1) GROUP BY 1) s USING (cohort_week)
GROUP BY 1, 2, 3

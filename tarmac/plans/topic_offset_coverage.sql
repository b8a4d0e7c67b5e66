SELECT partition, count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
  max("offset") - min("offset") + 1 - count(*) AS gaps, min(timestamp AT TIME ZONE 'UTC') AS first_sent,
  max(timestamp AT TIME ZONE 'UTC') AS last_sent, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM ride_messages GROUP BY 1

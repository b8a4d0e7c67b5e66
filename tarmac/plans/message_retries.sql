SELECT r.value, m.ride_id, r.copies, r.first_sent, r.last_sent
FROM (SELECT value, count(*) AS copies, min(timestamp AT TIME ZONE 'UTC') AS first_sent, max(timestamp AT TIME ZONE 'UTC') AS last_sent
      FROM ride_messages WHERE value IS NOT NULL GROUP BY 1 HAVING count(*) >= 2) r
LEFT JOIN (SELECT DISTINCT value, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                                  THEN CASE WHEN json_type(decode(value), '$.ride_id') = 'VARCHAR' THEN json_extract_string(decode(value), '$.ride_id')
                                            WHEN json_type(decode(value), '$.ride_id') <> 'NULL' THEN json_extract(decode(value), '$.ride_id')::VARCHAR END END AS ride_id
           FROM ride_messages WHERE value IS NOT NULL) m ON r.value = m.value

SELECT send_date, count(*) AS messages, count(*) FILTER (WHERE b IS NULL) AS no_event_time,
  count(*) FILTER (WHERE late > 180000000) AS beyond_3_minutes, count(*) FILTER (WHERE late > 86400000000) AS beyond_1_day,
  count(*) FILTER (WHERE late > 31 * 86400000000) AS beyond_31_days, count(*) FILTER (WHERE late < 0) AS early,
  max(CAST(trunc(late / 1000000) AS BIGINT)) AS max_lateness_seconds
FROM (SELECT CAST(ts AS DATE) AS send_date, b, epoch_us(ts) - epoch_us(b) AS late FROM (
  SELECT ts, CASE WHEN regexp_full_match(bt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN CASE WHEN regexp_matches(bt, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN TRY_CAST(bt AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE TRY_CAST(bt AS TIMESTAMP) END END AS b FROM (
    SELECT ts, CASE WHEN json_type(j, '$.booking_timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.booking_timestamp') WHEN json_type(j, '$.booking_timestamp') <> 'NULL' THEN json_extract(j, '$.booking_timestamp')::VARCHAR END AS bt FROM (
      SELECT timestamp AT TIME ZONE 'UTC' AS ts,
             CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                  THEN decode(value) END AS j
      FROM ride_messages))))
GROUP BY 1

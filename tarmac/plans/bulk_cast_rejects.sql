SELECT ride_id, 'bad_booking_timestamp' AS problem, booking_timestamp AS booking_text, rating FROM backfill_rides
WHERE booking_timestamp IS NOT NULL AND (CASE WHEN regexp_full_match(booking_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN CASE WHEN regexp_matches(booking_timestamp, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN TRY_CAST(booking_timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE TRY_CAST(booking_timestamp AS TIMESTAMP) END END) IS NULL
UNION ALL
SELECT ride_id, 'fractional_rating', booking_timestamp, rating FROM backfill_rides WHERE rating IS NOT NULL AND rating <> floor(rating)

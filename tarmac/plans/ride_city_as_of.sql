SELECT r.ride_id, r.booking_timestamp, r.pickup_city_id, v.city AS pickup_city, v.region, v.updated_at AS city_updated_at
FROM (SELECT ride_id, booking_timestamp, pickup_city_id FROM staged WHERE ride_id IS NOT NULL) r
ASOF LEFT JOIN (SELECT city_id, valid_from, city, region, state, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id, valid_from ORDER BY city ASC NULLS LAST, region ASC NULLS LAST,
    state ASC NULLS LAST, updated_at ASC NULLS LAST) AS _rn
  FROM (SELECT *, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?')
        THEN CASE WHEN regexp_matches(updated_at, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN TRY_CAST(updated_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                  ELSE TRY_CAST(updated_at AS TIMESTAMP) END END AS valid_from FROM map_cities) WHERE valid_from IS NOT NULL) WHERE _rn = 1) v ON r.pickup_city_id = v.city_id AND r.booking_timestamp >= v.valid_from

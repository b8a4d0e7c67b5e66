SELECT city_id, city, state, region, updated_at FROM (SELECT city_id, city, state, region, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY _at DESC NULLS LAST, updated_at DESC NULLS LAST,
    city DESC NULLS LAST, state DESC NULLS LAST, region DESC NULLS LAST) AS _rn
  FROM (SELECT *, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?')
        THEN CASE WHEN regexp_matches(updated_at, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN TRY_CAST(updated_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                  ELSE TRY_CAST(updated_at AS TIMESTAMP) END END AS _at FROM map_cities)) WHERE _rn = 1)

SELECT CAST(hour(p) AS INTEGER) AS hour_of_day, count(*) AS rides, avg(surge_multiplier) AS avg_surge,
  CASE WHEN count(surge_multiplier) > 0
       THEN (count(*) FILTER (WHERE surge_multiplier > 1.0)) / count(surge_multiplier) END AS surged_share
FROM (SELECT *, CASE WHEN regexp_full_match(pickup_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                     THEN TRY_CAST(pickup_timestamp AS TIMESTAMP) END AS p FROM rides)
WHERE p IS NOT NULL GROUP BY 1

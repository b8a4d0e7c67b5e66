WITH trips AS (
  SELECT ride_id, CAST(pickup_timestamp AS TIMESTAMP) AS pickup_at,
    radians(pickup_latitude) AS a, radians(pickup_longitude) AS b, radians(dropoff_latitude) AS c, radians(dropoff_longitude) AS d
  FROM rides WHERE ride_id IS NOT NULL AND ride_status_id = 1
    AND regexp_full_match(pickup_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
    AND abs(pickup_latitude) <= 90 AND abs(pickup_longitude) <= 180 AND NOT (pickup_latitude = 0 AND pickup_longitude = 0)
    AND abs(dropoff_latitude) <= 90 AND abs(dropoff_longitude) <= 180 AND NOT (dropoff_latitude = 0 AND dropoff_longitude = 0)
), pairs AS (
  SELECT x.ride_id, y.ride_id AS partner,
    2 * 3958.8 * asin(sqrt(sin((x.a - y.a) / 2) ** 2 + cos(x.a) * cos(y.a) * sin((x.b - y.b) / 2) ** 2)) AS pickup,
    2 * 3958.8 * asin(sqrt(sin((x.c - y.c) / 2) ** 2 + cos(x.c) * cos(y.c) * sin((x.d - y.d) / 2) ** 2)) AS dropoff
  FROM trips x JOIN trips y ON x.ride_id <> y.ride_id AND y.pickup_at BETWEEN x.pickup_at - INTERVAL 10 MINUTE AND x.pickup_at + INTERVAL 10 MINUTE
), best AS (
  SELECT ride_id, partner, pickup + dropoff AS gap, count(*) OVER (PARTITION BY ride_id) AS n,
    row_number() OVER (PARTITION BY ride_id ORDER BY pickup + dropoff, partner) AS place
  FROM pairs WHERE pickup <= 2 AND dropoff <= 2
)
SELECT ride_id, coalesce(n, 0) AS partners, partner AS best_partner_id, gap AS gap_miles
FROM trips LEFT JOIN (SELECT * FROM best WHERE place = 1) USING (ride_id)

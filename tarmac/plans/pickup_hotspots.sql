WITH places AS (
  SELECT pickup_city_id, CAST(floor(CAST(pickup_latitude AS DECIMAL(38,20)) * 100) AS INT) AS lat_cell,
    CAST(floor(CAST(pickup_longitude AS DECIMAL(38,20)) * 100) AS INT) AS lon_cell
  FROM rides WHERE ride_id IS NOT NULL AND pickup_city_id IN (SELECT city_id FROM map_cities)
    AND abs(pickup_latitude) <= 90 AND abs(pickup_longitude) <= 180 AND NOT (pickup_latitude = 0 AND pickup_longitude = 0)
), cells AS (
  SELECT pickup_city_id, lat_cell, lon_cell, count(*) AS rides FROM places GROUP BY ALL
), areas AS (
  SELECT pickup_city_id, min(lat_cell) AS south, max(lat_cell) AS north, min(lon_cell) AS west, max(lon_cell) AS east,
    CAST((max(lat_cell) - min(lat_cell) + 1) AS BIGINT) * (max(lon_cell) - min(lon_cell) + 1) AS n,
    sum(rides) AS total, sum(rides * rides) AS squares
  FROM cells GROUP BY ALL
), scored AS (
  SELECT c.pickup_city_id, c.lat_cell, c.lon_cell, any_value(c.rides) AS rides, any_value(n) AS n, sum(o.rides) AS s,
    any_value((least(c.lat_cell + 1, north) - greatest(c.lat_cell - 1, south) + 1)
      * (least(c.lon_cell + 1, east) - greatest(c.lon_cell - 1, west) + 1)) AS k,
    any_value(total / n) AS m, any_value(CASE WHEN n * squares = total * total THEN 0 ELSE sqrt(squares / n - (total / n) ** 2) END) AS sd
  FROM cells c JOIN areas USING (pickup_city_id) JOIN cells o ON o.pickup_city_id = c.pickup_city_id
    AND abs(o.lat_cell - c.lat_cell) <= 1 AND abs(o.lon_cell - c.lon_cell) <= 1
  GROUP BY c.pickup_city_id, c.lat_cell, c.lon_cell
)
SELECT pickup_city_id, lat_cell, lon_cell, rides,
  CASE WHEN n > 1 AND sd > 0 AND n > k THEN (s - m * k) / (sd * sqrt((n * k - k * k) / (n - 1))) END AS z_score
FROM scored

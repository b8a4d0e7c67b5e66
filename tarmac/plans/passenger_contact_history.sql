WITH rep AS (
  SELECT * FROM (SELECT passenger_id, booking_timestamp, passenger_name, passenger_email, passenger_phone,
    row_number() OVER (PARTITION BY passenger_id, booking_timestamp ORDER BY ride_id DESC NULLS LAST, passenger_name DESC NULLS LAST,
      passenger_email DESC NULLS LAST, passenger_phone DESC NULLS LAST) AS _rn
    FROM staged WHERE passenger_id IS NOT NULL AND booking_timestamp IS NOT NULL) WHERE _rn = 1),
marked AS (
  SELECT *, lag(row(passenger_name, passenger_email, passenger_phone)) OVER (PARTITION BY passenger_id ORDER BY booking_timestamp) AS prev
  FROM rep),
starts AS (
  SELECT * FROM marked WHERE prev IS NULL OR prev IS DISTINCT FROM row(passenger_name, passenger_email, passenger_phone))
SELECT passenger_id, passenger_name, passenger_email, passenger_phone, booking_timestamp AS valid_from,
  lead(booking_timestamp) OVER (PARTITION BY passenger_id ORDER BY booking_timestamp) AS valid_to,
  lead(booking_timestamp) OVER (PARTITION BY passenger_id ORDER BY booking_timestamp) IS NULL AS is_current
FROM starts

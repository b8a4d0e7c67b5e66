SELECT passenger_id, passenger_name, passenger_email, passenger_phone, booking_timestamp AS last_booked_at FROM (
  SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY booking_timestamp DESC, ride_id DESC NULLS LAST,
    passenger_name DESC NULLS LAST, passenger_email DESC NULLS LAST, passenger_phone DESC NULLS LAST) AS _rn
  FROM staged WHERE passenger_id IS NOT NULL AND booking_timestamp IS NOT NULL) WHERE _rn = 1

SELECT ride_id, booking_timestamp, strftime(booking_timestamp, '%Y-%m-%dT%H:%M:%S.%f') AS booking_iso FROM staged

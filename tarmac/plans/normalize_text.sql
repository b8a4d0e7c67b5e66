SELECT ride_id, regexp_replace(pickup_address, '\r\n|\n|\r', ', ', 'g') AS pickup_address,
  regexp_replace(dropoff_address, '\r\n|\n|\r', ', ', 'g') AS dropoff_address,
  upper(substring(vehicle_model, 1, 1)) || lower(substring(vehicle_model, 2)) AS vehicle_model
FROM staged

-- First-seen rides: one staged row per ride_id (NULL one value), the earliest booking first,
-- then the smallest values of the 43 columns in order, NULLs last. Needs the staged CTE.
first_seen AS (
  SELECT ride_id, confirmation_number, passenger_id, driver_id, vehicle_id, pickup_location_id, dropoff_location_id, vehicle_type_id, vehicle_make_id, payment_method_id, ride_status_id, pickup_city_id, dropoff_city_id, cancellation_reason_id, passenger_name, passenger_email, passenger_phone, driver_name, driver_rating, driver_phone, driver_license, vehicle_model, vehicle_color, license_plate, pickup_address, pickup_latitude, pickup_longitude, dropoff_address, dropoff_latitude, dropoff_longitude, distance_miles, duration_minutes, booking_timestamp, pickup_timestamp, dropoff_timestamp, base_fare, distance_fare, time_fare, surge_multiplier, subtotal, tip_amount, total_fare, rating
  FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY
      booking_timestamp ASC NULLS LAST,
      ride_id ASC NULLS LAST,
      confirmation_number ASC NULLS LAST,
      passenger_id ASC NULLS LAST,
      driver_id ASC NULLS LAST,
      vehicle_id ASC NULLS LAST,
      pickup_location_id ASC NULLS LAST,
      dropoff_location_id ASC NULLS LAST,
      vehicle_type_id ASC NULLS LAST,
      vehicle_make_id ASC NULLS LAST,
      payment_method_id ASC NULLS LAST,
      ride_status_id ASC NULLS LAST,
      pickup_city_id ASC NULLS LAST,
      dropoff_city_id ASC NULLS LAST,
      cancellation_reason_id ASC NULLS LAST,
      passenger_name ASC NULLS LAST,
      passenger_email ASC NULLS LAST,
      passenger_phone ASC NULLS LAST,
      driver_name ASC NULLS LAST,
      driver_rating ASC NULLS LAST,
      driver_phone ASC NULLS LAST,
      driver_license ASC NULLS LAST,
      vehicle_model ASC NULLS LAST,
      vehicle_color ASC NULLS LAST,
      license_plate ASC NULLS LAST,
      pickup_address ASC NULLS LAST,
      pickup_latitude ASC NULLS LAST,
      pickup_longitude ASC NULLS LAST,
      dropoff_address ASC NULLS LAST,
      dropoff_latitude ASC NULLS LAST,
      dropoff_longitude ASC NULLS LAST,
      distance_miles ASC NULLS LAST,
      duration_minutes ASC NULLS LAST,
      booking_timestamp ASC NULLS LAST,
      pickup_timestamp ASC NULLS LAST,
      dropoff_timestamp ASC NULLS LAST,
      base_fare ASC NULLS LAST,
      distance_fare ASC NULLS LAST,
      time_fare ASC NULLS LAST,
      surge_multiplier ASC NULLS LAST,
      subtotal ASC NULLS LAST,
      tip_amount ASC NULLS LAST,
      total_fare ASC NULLS LAST,
      rating ASC NULLS LAST) AS _rn
    FROM staged
  ) WHERE _rn = 1
),
rides AS (
  SELECT * FROM first_seen WHERE ride_id IS NOT NULL
)

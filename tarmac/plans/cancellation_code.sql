SELECT s.ride_id, s.ride_status_id, s.cancellation_reason_id,
  CASE WHEN st.cancelled THEN s.cancellation_reason_id ELSE 4 END AS cancellation_code
FROM staged s LEFT JOIN (SELECT ride_status_id, bool_or(is_completed = false) AS cancelled FROM map_ride_statuses GROUP BY 1) st
  ON s.ride_status_id = st.ride_status_id

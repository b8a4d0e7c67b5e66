SELECT passenger_id, count(DISTINCT passenger_name) AS names, count(DISTINCT passenger_email) AS emails,
  count(DISTINCT passenger_phone) AS phones, count(DISTINCT ride_id) AS rides
FROM staged WHERE passenger_id IS NOT NULL GROUP BY 1
HAVING count(DISTINCT passenger_name) >= 2 OR count(DISTINCT passenger_email) >= 2 OR count(DISTINCT passenger_phone) >= 2

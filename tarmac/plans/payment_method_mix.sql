SELECT r.payment_method_id, m.payment_method, r.rides, r.rides / sum(r.rides) OVER () AS share, r.fare_total
FROM (SELECT payment_method_id, count(*) AS rides, sum(total_fare) AS fare_total FROM rides GROUP BY 1) r
LEFT JOIN map_payment_methods m ON r.payment_method_id = m.payment_method_id

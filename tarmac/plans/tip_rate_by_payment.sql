SELECT payment_method_id, count(*) AS completed, count(*) FILTER (WHERE tip_amount > 0) AS tipped,
  avg(tip_amount) AS avg_tip,
  CASE WHEN sum(subtotal) FILTER (WHERE tip_amount IS NOT NULL AND subtotal IS NOT NULL) <> 0
       THEN sum(tip_amount) FILTER (WHERE tip_amount IS NOT NULL AND subtotal IS NOT NULL)
          / sum(subtotal) FILTER (WHERE tip_amount IS NOT NULL AND subtotal IS NOT NULL) END AS tip_ratio
FROM rides WHERE ride_status_id = 1 GROUP BY 1

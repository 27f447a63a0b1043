SELECT strftime(s.created_at, '%Y-%m') AS month, count(*) AS shipment_count,
  SUM(s.shipping_cost) AS total_revenue
FROM shipments s WHERE s.created_at >= TIMESTAMP '2024-09-30 00:00:00'
GROUP BY 1 ORDER BY 1

SELECT SUM(s.shipping_cost) AS total_revenue,
  CAST(SUM(s.shipping_cost) / count(s.shipping_cost) AS DECIMAL(16,6)) AS avg_revenue,
  MAX(s.shipping_cost) AS max_revenue, MIN(s.shipping_cost) AS min_revenue
FROM shipments s WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00'

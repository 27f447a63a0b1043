SELECT s.origin_address, s.destination_address, count(*) AS count, SUM(s.shipping_cost) AS total_revenue,
  CAST(SUM(s.shipping_cost) / count(s.shipping_cost) AS DECIMAL(16,6)) AS avg_revenue
FROM shipments s WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00' GROUP BY 1, 2
ORDER BY count DESC, s.origin_address, s.destination_address LIMIT 10

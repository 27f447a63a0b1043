SELECT s.status, count(*) AS count, SUM(s.shipping_cost) AS total_revenue
FROM shipments s WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00' AND s.driver_id = 3 GROUP BY s.status

WITH g AS (
  SELECT s.client_id, count(*) AS count, SUM(s.shipping_cost) AS total_revenue
  FROM shipments s WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00' GROUP BY s.client_id)
SELECT g.client_id, c.business_name AS client_name, g.count, g.total_revenue
FROM g LEFT JOIN client_accounts c ON c.id = g.client_id
ORDER BY g.count DESC, g.client_id ASC NULLS FIRST LIMIT 10

WITH g AS (
  SELECT s.driver_id, count(*) AS count,
    count(*) FILTER (WHERE s.status = 'entregado') AS completed_count,
    SUM(s.shipping_cost) AS total_revenue
  FROM shipments s WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00' GROUP BY s.driver_id)
SELECT g.driver_id, u.firstname || ' ' || u.lastname AS driver_name, g.count, g.completed_count, g.total_revenue,
  CAST(CAST(((2 * CAST(g.completed_count AS HUGEINT) * 10000 + (g.count)) // (2 * (g.count))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(6,2)) AS completion_rate
FROM g LEFT JOIN app_users u ON u.id = g.driver_id
ORDER BY g.count DESC, g.driver_id ASC NULLS FIRST LIMIT 10

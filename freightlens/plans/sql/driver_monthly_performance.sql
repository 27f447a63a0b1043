WITH g AS (
  SELECT strftime(s.created_at, '%Y-%m') AS month, count(*) AS shipment_count,
    count(*) FILTER (WHERE s.status = 'entregado') AS completed_count,
    SUM(s.shipping_cost) AS total_revenue
  FROM shipments s WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00' AND s.driver_id = 3 GROUP BY 1)
SELECT month, shipment_count, completed_count, total_revenue,
  CAST(CAST(((2 * CAST(completed_count AS HUGEINT) * 10000 + (shipment_count)) // (2 * (shipment_count))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(6,2)) AS completion_rate
FROM g ORDER BY month

WITH d AS (
  SELECT u.id, u.firstname || ' ' || u.lastname AS driver_name, count(*) AS shipment_count,
    count(*) FILTER (WHERE s.status = 'entregado') AS completed_count,
    SUM(s.shipping_cost) AS total_revenue
  FROM shipments s JOIN app_users u ON u.id = s.driver_id AND u.role = 'transportista' AND u.active
  WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00'
  GROUP BY u.id, u.firstname, u.lastname)
SELECT id, driver_name, shipment_count, completed_count, total_revenue,
  CAST(CAST(((2 * CAST(completed_count AS HUGEINT) * 10000 + (shipment_count)) // (2 * (shipment_count))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(6,2)) AS completion_rate
FROM d ORDER BY shipment_count DESC, id ASC LIMIT 10

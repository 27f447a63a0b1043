WITH d AS (
  SELECT u.id, u.firstname || ' ' || u.lastname AS driver_name, SUM(s.shipping_cost) AS total_revenue, count(*) AS shipment_count
  FROM shipments s JOIN app_users u ON u.id = s.driver_id AND u.role = 'transportista' AND u.active
  WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00'
  GROUP BY u.id, u.firstname, u.lastname)
SELECT id, driver_name, total_revenue, shipment_count,
  CAST(CAST(((2 * CAST((total_revenue) * 100 AS HUGEINT) + (shipment_count)) // (2 * (shipment_count))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) AS avg_revenue_per_shipment
FROM d ORDER BY total_revenue DESC, id ASC LIMIT 10

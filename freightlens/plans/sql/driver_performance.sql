WITH g AS (
  SELECT s.driver_id, count(*) AS shipment_count,
    count(*) FILTER (WHERE s.status = 'entregado') AS completed_count,
    count(*) FILTER (WHERE s.status = 'en_transito') AS in_transit_count,
    count(*) FILTER (WHERE s.status = 'pendiente') AS pending_count,
    count(*) FILTER (WHERE s.status = 'cancelado') AS cancelled_count,
    SUM(s.shipping_cost) AS total_revenue
  FROM shipments s WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00' GROUP BY s.driver_id)
SELECT u.id, u.firstname || ' ' || u.lastname AS driver_name,
  coalesce(g.shipment_count, 0) AS shipment_count, coalesce(g.completed_count, 0) AS completed_count,
  coalesce(g.in_transit_count, 0) AS in_transit_count, coalesce(g.pending_count, 0) AS pending_count,
  coalesce(g.cancelled_count, 0) AS cancelled_count, g.total_revenue,
  CASE WHEN coalesce(g.shipment_count, 0) = 0 THEN CAST(0 AS DECIMAL(6,2))
       ELSE CAST(CAST(((2 * CAST(g.completed_count AS HUGEINT) * 10000 + (g.shipment_count)) // (2 * (g.shipment_count))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(6,2)) END AS completion_rate
FROM app_users u LEFT JOIN g ON g.driver_id = u.id
WHERE u.role = 'transportista' AND u.active
ORDER BY shipment_count DESC, u.id ASC

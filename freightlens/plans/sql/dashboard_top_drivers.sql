WITH j AS (
  SELECT coalesce(u.id, 0) AS driver_id,
    CASE WHEN u.id IS NULL THEN 'Sin asignar' ELSE u.firstname || ' ' || u.lastname END AS driver_name,
    s.shipping_cost
  FROM shipments s LEFT JOIN app_users u ON u.id = s.driver_id AND u.role = 'transportista'
  WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00')
SELECT driver_id, driver_name, count(*) AS shipment_count, CAST(SUM(shipping_cost) AS DECIMAL(22,2)) AS total_revenue
FROM j GROUP BY driver_id, driver_name
ORDER BY shipment_count DESC, driver_id ASC, driver_name ASC NULLS FIRST LIMIT 5

SELECT u.id, u.firstname || ' ' || u.lastname AS driver_name, count(*) AS shipment_count, SUM(s.shipping_cost) AS total_revenue,
  count(*) FILTER (WHERE s.status = 'entregado') AS completed_count
FROM shipments s JOIN app_users u ON u.id = s.driver_id AND u.role = 'transportista'
WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00'
GROUP BY u.id, u.firstname, u.lastname ORDER BY shipment_count DESC, u.id ASC

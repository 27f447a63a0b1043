WITH s AS (SELECT * FROM shipments s WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00'),
c AS (
  SELECT count(*) AS total_shipments,
    count(*) FILTER (WHERE status = 'pendiente') AS pending_shipments,
    count(*) FILTER (WHERE status = 'en_transito') AS in_transit_shipments,
    count(*) FILTER (WHERE status = 'entregado') AS delivered_shipments,
    count(*) FILTER (WHERE status = 'cancelado') AS cancelled_shipments,
    CAST(coalesce(SUM(shipping_cost), 0) AS DECIMAL(22,2)) AS total_revenue
  FROM s),
sh AS (
  SELECT status, count(*) AS count,
    CAST(CAST(((2 * CAST(count(*) AS HUGEINT) * 1000 + (SELECT total_shipments FROM c)) // (2 * (SELECT total_shipments FROM c))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,1)) AS percentage
  FROM s GROUP BY status),
dj AS (
  SELECT coalesce(u.id, 0) AS driver_id,
    CASE WHEN u.id IS NULL THEN 'Sin asignar' ELSE u.firstname || ' ' || u.lastname END AS driver_name, s.shipping_cost
  FROM s LEFT JOIN app_users u ON u.id = s.driver_id AND u.role = 'transportista'),
d AS (
  SELECT driver_id, driver_name, count(*) AS shipment_count, CAST(SUM(shipping_cost) AS DECIMAL(22,2)) AS total_revenue
  FROM dj GROUP BY driver_id, driver_name
  ORDER BY shipment_count DESC, driver_id ASC, driver_name ASC NULLS FIRST LIMIT 5),
cj AS (
  SELECT coalesce(a.id, 0) AS id, CASE WHEN a.id IS NULL THEN s.customer ELSE a.business_name END AS business_name,
    s.shipping_cost
  FROM s LEFT JOIN client_accounts a ON a.id = s.client_id),
cl AS (
  SELECT id, business_name, count(*) AS shipment_count, CAST(SUM(shipping_cost) AS DECIMAL(22,2)) AS total_revenue
  FROM cj GROUP BY id, business_name
  ORDER BY shipment_count DESC, id ASC, business_name ASC NULLS FIRST LIMIT 5)
SELECT c.total_shipments, c.pending_shipments, c.in_transit_shipments, c.delivered_shipments, c.cancelled_shipments,
  (SELECT count(*) FROM client_accounts WHERE status = 'active') AS active_clients,
  c.total_revenue,
  CASE WHEN c.total_shipments = 0 THEN CAST(0 AS DECIMAL(5,1))
       ELSE CAST(CAST(((2 * CAST(c.delivered_shipments AS HUGEINT) * 1000 + c.total_shipments) // (2 * c.total_shipments)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,1)) END AS delivery_success_rate,
  coalesce((SELECT list(struct_pack(status := status, count := count, percentage := percentage) ORDER BY status) FROM sh), []) AS status_share,
  coalesce((SELECT list(struct_pack(driver_id := driver_id, driver_name := driver_name, shipment_count := shipment_count, total_revenue := total_revenue) ORDER BY shipment_count DESC, driver_id, driver_name NULLS FIRST) FROM d), []) AS top_drivers,
  coalesce((SELECT list(struct_pack(id := id, business_name := business_name, shipment_count := shipment_count, total_revenue := total_revenue) ORDER BY shipment_count DESC, id, business_name NULLS FIRST) FROM cl), []) AS top_clients
FROM c

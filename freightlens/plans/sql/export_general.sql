SELECT s.id, s.ref_code, s.customer, u.firstname || ' ' || u.lastname AS driver_name, s.origin_address, s.destination_address,
  s.shipping_cost, s.status, CAST(s.created_at AS DATE) AS created_day
FROM shipments s LEFT JOIN app_users u ON u.id = s.driver_id
WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00' ORDER BY s.created_at DESC, s.id DESC

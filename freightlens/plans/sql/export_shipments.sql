SELECT s.ref_code, s.customer, CAST(s.created_at AS DATE) AS day, s.origin_address, s.destination_address,
  s.shipping_cost, s.status
FROM shipments s WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00' ORDER BY s.created_at DESC, s.id DESC

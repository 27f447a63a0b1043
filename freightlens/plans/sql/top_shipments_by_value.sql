SELECT s.id, s.ref_code, s.customer, s.origin_address, s.destination_address, s.shipping_cost, s.created_at
FROM shipments s WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00' ORDER BY s.shipping_cost DESC, s.id ASC LIMIT 10

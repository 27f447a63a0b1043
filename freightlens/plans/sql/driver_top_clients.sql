SELECT c.id, c.business_name AS client_name, count(*) AS shipment_count, SUM(s.shipping_cost) AS total_revenue
FROM shipments s JOIN client_accounts c ON c.id = s.client_id
WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00' AND s.driver_id = 3
GROUP BY c.id, c.business_name ORDER BY shipment_count DESC, c.id ASC LIMIT 5

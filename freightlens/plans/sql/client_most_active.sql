SELECT c.id, c.business_name, count(s.id) AS shipment_count, SUM(s.shipping_cost) AS total_revenue,
  MAX(s.created_at) AS last_shipment_date
FROM client_accounts c JOIN shipments s ON s.client_id = c.id
WHERE c.status = 'active' AND s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00'
GROUP BY c.id, c.business_name
ORDER BY shipment_count DESC, c.id ASC LIMIT 10

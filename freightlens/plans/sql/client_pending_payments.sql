SELECT c.id, c.business_name,
  SUM(CASE WHEN i.status = 'pendiente' THEN i.total ELSE 0 END) AS pending_amount,
  count(*) FILTER (WHERE i.status = 'pendiente') AS pending_count,
  MAX(i.due_date) AS next_due_date
FROM client_accounts c JOIN shipments s ON s.client_id = c.id JOIN invoices i ON i.shipment_id = s.id
WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00'
GROUP BY c.id, c.business_name
HAVING SUM(CASE WHEN i.status = 'pendiente' THEN i.total ELSE 0 END) > 0
ORDER BY pending_amount DESC, c.id ASC LIMIT 10

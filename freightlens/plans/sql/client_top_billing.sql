SELECT c.id, c.business_name, count(i.id) AS invoice_count, SUM(i.total) AS total_billed,
  SUM(CASE WHEN i.status = 'pagada' THEN i.total ELSE 0 END) AS total_paid,
  SUM(CASE WHEN i.status = 'pendiente' THEN i.total ELSE 0 END) AS total_pending
FROM client_accounts c JOIN shipments s ON s.client_id = c.id JOIN invoices i ON i.shipment_id = s.id
WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00'
GROUP BY c.id, c.business_name
ORDER BY total_billed DESC, c.id ASC LIMIT 10

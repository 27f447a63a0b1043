SELECT c.id, c.business_name, count(i.id) AS paid_invoices,
  AVG(CAST(i.updated_at AS DATE) - i.issue_date)::DOUBLE AS avg_payment_days
FROM client_accounts c JOIN shipments s ON s.client_id = c.id JOIN invoices i ON i.shipment_id = s.id
WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00' AND i.status = 'pagada'
GROUP BY c.id, c.business_name HAVING count(i.id) >= 3
ORDER BY avg_payment_days ASC, c.id ASC LIMIT 10

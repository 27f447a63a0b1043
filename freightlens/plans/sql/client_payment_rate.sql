WITH g AS (
  SELECT c.id, c.business_name, count(i.id) AS invoice_count,
    count(*) FILTER (WHERE i.status = 'pagada') AS paid_count, SUM(i.total) AS total_billed
  FROM client_accounts c JOIN shipments s ON s.client_id = c.id JOIN invoices i ON i.shipment_id = s.id
  WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00'
  GROUP BY c.id, c.business_name HAVING count(i.id) > 3)
SELECT id, business_name, invoice_count, paid_count,
  CAST(CAST(((2 * CAST(paid_count AS HUGEINT) * 10000 + (invoice_count)) // (2 * (invoice_count))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(6,2)) AS payment_rate, total_billed
FROM g ORDER BY payment_rate DESC, id ASC LIMIT 10

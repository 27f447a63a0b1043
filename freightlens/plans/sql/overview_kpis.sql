SELECT
  (SELECT 100.0 * count(*) FILTER (WHERE s.status = 'entregado') / nullif(count(*), 0) FROM shipments s WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00')::DOUBLE AS delivery_success_rate,
  (SELECT 100.0 * count(*) FILTER (WHERE i.status = 'pagada') / nullif(count(*), 0) FROM invoices i WHERE i.issue_date >= DATE '2024-01-01' AND i.issue_date <= DATE '2024-12-31')::DOUBLE AS payment_success_rate,
  (SELECT CAST(SUM(s.shipping_cost) / count(s.shipping_cost) AS DECIMAL(16,6)) FROM shipments s WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00') AS avg_shipment_value,
  (SELECT CAST(SUM(i.total) / count(i.total) AS DECIMAL(16,6)) FROM invoices i WHERE i.issue_date >= DATE '2024-01-01' AND i.issue_date <= DATE '2024-12-31') AS avg_invoice_value

SELECT
  (SELECT SUM(i.total) FROM invoices i WHERE i.issue_date >= DATE '2024-01-01' AND i.issue_date <= DATE '2024-12-31') AS total_invoiced,
  (SELECT SUM(i.total) FROM invoices i WHERE i.issue_date >= DATE '2024-01-01' AND i.issue_date <= DATE '2024-12-31' AND i.status = 'pagada') AS total_collected,
  (SELECT SUM(i.total) FROM invoices i WHERE i.issue_date >= DATE '2024-01-01' AND i.issue_date <= DATE '2024-12-31' AND i.status = 'pendiente') AS total_pending,
  (SELECT SUM(s.shipping_cost) FROM shipments s WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00') AS total_shipping_revenue

SELECT SUM(i.total) AS total_invoiced,
  SUM(CASE WHEN i.status = 'pagada' THEN i.total ELSE 0 END) AS total_collected,
  SUM(CASE WHEN i.status = 'pendiente' THEN i.total ELSE 0 END) AS total_pending
FROM invoices i WHERE i.issue_date >= DATE '2024-01-01' AND i.issue_date <= DATE '2024-12-31'

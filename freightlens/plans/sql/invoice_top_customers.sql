SELECT i.customer, count(*) AS count, SUM(i.total) AS total_amount,
  SUM(CASE WHEN i.status = 'pagada' THEN i.total ELSE 0 END) AS paid_amount,
  SUM(CASE WHEN i.status = 'pendiente' THEN i.total ELSE 0 END) AS pending_amount
FROM invoices i WHERE i.issue_date >= DATE '2024-01-01' AND i.issue_date <= DATE '2024-12-31' GROUP BY i.customer
ORDER BY total_amount DESC, i.customer ASC LIMIT 10

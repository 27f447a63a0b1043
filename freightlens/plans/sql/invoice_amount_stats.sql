SELECT CAST(SUM(i.total) / count(i.total) AS DECIMAL(16,6)) AS average_total,
  MIN(i.total) AS min_total, MAX(i.total) AS max_total,
  AVG(i.due_date - i.issue_date)::DOUBLE AS avg_payment_term
FROM invoices i WHERE i.issue_date >= DATE '2024-01-01' AND i.issue_date <= DATE '2024-12-31'

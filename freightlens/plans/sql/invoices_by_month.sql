SELECT strftime(i.issue_date, '%Y-%m') AS month, count(*) AS count, SUM(i.total) AS total_amount,
  SUM(CASE WHEN i.status = 'pagada' THEN i.total ELSE 0 END) AS paid_amount
FROM invoices i WHERE i.issue_date >= DATE '2024-01-01' AND i.issue_date <= DATE '2024-12-31' GROUP BY 1 ORDER BY 1 DESC

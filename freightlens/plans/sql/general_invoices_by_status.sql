SELECT i.status, count(*) AS count FROM invoices i WHERE i.issue_date >= DATE '2024-01-01' AND i.issue_date <= DATE '2024-12-31' GROUP BY i.status

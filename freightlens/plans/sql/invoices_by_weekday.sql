SELECT CAST(dayofweek(i.issue_date) + 1 AS INTEGER) AS day_number, dayname(i.issue_date) AS day_name,
  count(*) AS count, SUM(i.total) AS total_amount
FROM invoices i WHERE i.issue_date >= DATE '2024-01-01' AND i.issue_date <= DATE '2024-12-31' GROUP BY 1, 2 ORDER BY 1

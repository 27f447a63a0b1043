WITH p AS (SELECT (CAST(i.updated_at AS DATE) - i.due_date) AS late
  FROM invoices i WHERE i.issue_date >= DATE '2024-01-01' AND i.issue_date <= DATE '2024-12-31' AND i.status = 'pagada')
SELECT count(*) AS total_paid,
  SUM(CASE WHEN late <= 0 THEN 1 ELSE 0 END) AS paid_on_time,
  SUM(CASE WHEN late > 0 THEN 1 ELSE 0 END) AS paid_late,
  AVG(greatest(late, 0))::DOUBLE AS avg_days_late
FROM p

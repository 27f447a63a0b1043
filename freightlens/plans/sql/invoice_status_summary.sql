SELECT count(*) AS total,
  SUM(CASE WHEN i.status = 'pendiente' THEN 1 ELSE 0 END) AS pendientes,
  SUM(CASE WHEN i.status = 'pagada' THEN 1 ELSE 0 END) AS pagadas,
  SUM(CASE WHEN i.status = 'vencida' THEN 1 ELSE 0 END) AS vencidas,
  SUM(CASE WHEN i.status = 'cancelada' THEN 1 ELSE 0 END) AS canceladas,
  SUM(i.total) AS total_amount,
  SUM(CASE WHEN i.status = 'pagada' THEN i.total ELSE 0 END) AS total_paid,
  SUM(CASE WHEN i.status = 'pendiente' THEN i.total ELSE 0 END) AS total_pending
FROM invoices i WHERE i.issue_date >= DATE '2024-01-01' AND i.issue_date <= DATE '2024-12-31'

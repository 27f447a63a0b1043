SELECT count(*) AS total,
  SUM(CASE WHEN s.status = 'pendiente' THEN 1 ELSE 0 END) AS pendientes,
  SUM(CASE WHEN s.status = 'en_transito' THEN 1 ELSE 0 END) AS en_transito,
  SUM(CASE WHEN s.status = 'entregado' THEN 1 ELSE 0 END) AS entregados,
  SUM(CASE WHEN s.status = 'cancelado' THEN 1 ELSE 0 END) AS cancelados
FROM shipments s WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00'

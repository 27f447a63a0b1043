SELECT
  (SELECT count(*) FROM shipments s WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00') AS total_shipments,
  (SELECT count(*) FROM shipments s WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00' AND s.status = 'pendiente') AS pending_shipments,
  (SELECT count(*) FROM shipments s WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00' AND s.status = 'en_transito') AS in_transit_shipments,
  (SELECT count(*) FROM shipments s WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00' AND s.status = 'entregado') AS delivered_shipments,
  (SELECT count(*) FROM shipments s WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00' AND s.status = 'cancelado') AS cancelled_shipments,
  (SELECT count(*) FROM invoices i WHERE i.issue_date >= DATE '2024-01-01' AND i.issue_date <= DATE '2024-12-31') AS total_invoices,
  (SELECT count(*) FROM invoices i WHERE i.issue_date >= DATE '2024-01-01' AND i.issue_date <= DATE '2024-12-31' AND i.status = 'pendiente') AS pending_invoices,
  (SELECT count(*) FROM invoices i WHERE i.issue_date >= DATE '2024-01-01' AND i.issue_date <= DATE '2024-12-31' AND i.status = 'pagada') AS paid_invoices,
  (SELECT count(*) FROM client_accounts WHERE status = 'active') AS active_clients,
  (SELECT count(*) FROM app_users WHERE role = 'transportista' AND active) AS active_drivers

WITH a AS (SELECT id FROM app_users WHERE role = 'transportista' AND active),
g AS (SELECT s.driver_id, count(*) AS n, count(*) FILTER (WHERE s.status = 'entregado') AS done
  FROM shipments s JOIN a ON a.id = s.driver_id WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00' GROUP BY s.driver_id)
SELECT (SELECT count(*) FROM a) AS total_active_drivers,
  (SELECT AVG(n)::DOUBLE FROM g) AS avg_shipments_per_driver,
  (SELECT MAX(n) FROM g) AS max_shipments_by_driver,
  (SELECT AVG(100.0 * done / n)::DOUBLE FROM g) AS avg_completion_rate

WITH d AS (
  SELECT u.id, u.firstname || ' ' || u.lastname AS driver_name, count(DISTINCT CAST(s.created_at AS DATE)) AS working_days,
    count(*) AS total_shipments
  FROM shipments s JOIN app_users u ON u.id = s.driver_id AND u.role = 'transportista' AND u.active
  WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00'
  GROUP BY u.id, u.firstname, u.lastname)
SELECT id, driver_name, working_days, total_shipments,
  CAST(CAST(((2 * total_shipments * 100 + working_days) // (2 * working_days)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS shipments_per_day
FROM d ORDER BY shipments_per_day DESC, id ASC LIMIT 10

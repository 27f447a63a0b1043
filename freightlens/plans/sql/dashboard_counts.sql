WITH s AS (SELECT * FROM shipments s WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00'),
c AS (
  SELECT count(*) AS total_shipments,
    count(*) FILTER (WHERE status = 'pendiente') AS pending_shipments,
    count(*) FILTER (WHERE status = 'en_transito') AS in_transit_shipments,
    count(*) FILTER (WHERE status = 'entregado') AS delivered_shipments,
    count(*) FILTER (WHERE status = 'cancelado') AS cancelled_shipments,
    CAST(coalesce(SUM(shipping_cost), 0) AS DECIMAL(22,2)) AS total_revenue,
    count(DISTINCT client_id) AS period_clients, count(DISTINCT driver_id) AS period_drivers
  FROM s)
SELECT c.*,
  CASE WHEN total_shipments = 0 THEN CAST(0 AS DECIMAL(5,1))
       ELSE CAST(CAST(((2 * CAST(delivered_shipments AS HUGEINT) * 1000 + total_shipments) // (2 * total_shipments)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,1)) END AS delivery_success_rate,
  (SELECT count(*) FROM client_accounts WHERE status = 'active') AS active_clients
FROM c

WITH j AS (
  SELECT coalesce(c.id, 0) AS id, CASE WHEN c.id IS NULL THEN s.customer ELSE c.business_name END AS business_name,
    s.shipping_cost
  FROM shipments s LEFT JOIN client_accounts c ON c.id = s.client_id
  WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00')
SELECT id, business_name, count(*) AS shipment_count, CAST(SUM(shipping_cost) AS DECIMAL(22,2)) AS total_revenue
FROM j GROUP BY id, business_name
ORDER BY shipment_count DESC, id ASC, business_name ASC NULLS FIRST LIMIT 5

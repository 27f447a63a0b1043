WITH due AS (
    SELECT *, row_number() OVER (ORDER BY id) AS n FROM shipments s
    WHERE status = 'entregado'
      AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.shipment_id = s.id AND i.status <> 'cancelada')),
stored AS (SELECT max(id) AS top, count(*) FILTER (year(created_at) = 2026) AS issued FROM invoices)
SELECT id AS shipment_id, top + n AS invoice_id,
       'F-2026-' || CASE WHEN issued + n < 10000 THEN lpad((issued + n)::VARCHAR, 4, '0') ELSE (issued + n)::VARCHAR END AS invoice_number,
       customer, shipping_cost AS subtotal, 0::DECIMAL(12, 2) AS tax, shipping_cost AS total
FROM due, stored

WITH lines AS (
    SELECT invoice_id, sum(amount) AS amount, sum(amount - quantity * unit_price) AS off,
           bool_or(amount <> quantity * unit_price) AS wrong
    FROM invoice_items GROUP BY invoice_id),
valid AS (SELECT * FROM invoices WHERE status <> 'cancelada')
SELECT id AS invoice_id, 'line_amount' AS finding, off AS difference FROM invoices JOIN lines ON invoice_id = id WHERE wrong
UNION ALL
SELECT id, 'subtotal', subtotal - coalesce(amount, 0) FROM invoices LEFT JOIN lines ON invoice_id = id
WHERE subtotal <> coalesce(amount, 0)
UNION ALL
SELECT id, 'total', total - subtotal - tax FROM invoices WHERE total <> subtotal + tax
UNION ALL
SELECT id, 'repeated_number', NULL FROM invoices
WHERE invoice_number IN (SELECT invoice_number FROM invoices GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT id, 'billed_twice', NULL FROM valid
WHERE shipment_id IN (SELECT shipment_id FROM valid WHERE shipment_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT v.id, 'cancelled_shipment', NULL FROM valid v JOIN shipments s ON s.id = v.shipment_id WHERE s.status = 'cancelado'
UNION ALL
SELECT invoice_id, 'no_invoice', amount FROM lines WHERE invoice_id NOT IN (SELECT id FROM invoices)

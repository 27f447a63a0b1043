WITH i AS (SELECT * FROM invoices i WHERE i.issue_date >= DATE '2024-01-01' AND i.issue_date <= DATE '2024-12-31' AND (contains(translate(lower(i.customer), 'áéíóúüñ', 'aeiouun'), 'andina') OR contains(translate(lower(i.invoice_number), 'áéíóúüñ', 'aeiouun'), 'andina'))),
it AS (SELECT invoice_id, list(struct_pack(id := id, description := description, quantity := quantity, unit_price := unit_price, amount := amount) ORDER BY id) AS items
  FROM invoice_items WHERE invoice_id IN (SELECT id FROM i) GROUP BY invoice_id)
SELECT i.id, i.invoice_number, i.customer, i.customer_email, i.customer_phone, i.customer_address, i.issue_date, i.due_date, i.subtotal, i.tax, i.total, i.status, i.shipment_id, i.quickbooks_id, i.created_at, i.updated_at, s.customer AS shipment_customer, s.origin_address, s.destination_address,
  coalesce(it.items, []) AS items
FROM i LEFT JOIN shipments s ON s.id = i.shipment_id LEFT JOIN it ON it.invoice_id = i.id
ORDER BY i.created_at DESC, i.id DESC

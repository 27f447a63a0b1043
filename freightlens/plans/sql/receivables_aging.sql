SELECT c.id AS client_id, c.business_name, count(*) AS open_invoices, sum(i.total) AS total_due,
       coalesce(sum(i.total) FILTER (days <= 0), 0) AS not_due,
       coalesce(sum(i.total) FILTER (days BETWEEN 1 AND 30), 0) AS days_1_30,
       coalesce(sum(i.total) FILTER (days BETWEEN 31 AND 60), 0) AS days_31_60,
       coalesce(sum(i.total) FILTER (days BETWEEN 61 AND 90), 0) AS days_61_90,
       coalesce(sum(i.total) FILTER (days > 90), 0) AS days_over_90,
       min(i.due_date) AS oldest_due_date
FROM (SELECT *, DATE '2025-12-31' - due_date AS days FROM invoices WHERE status IN ('pendiente', 'vencida')) i
LEFT JOIN shipments s ON s.id = i.shipment_id
LEFT JOIN client_accounts c ON c.id = s.client_id
GROUP BY c.id, c.business_name

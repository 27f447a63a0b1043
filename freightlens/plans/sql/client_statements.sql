WITH billed AS (
    SELECT c.id AS client_id, i.*
    FROM invoices i LEFT JOIN shipments s ON s.id = i.shipment_id LEFT JOIN client_accounts c ON c.id = s.client_id
    WHERE i.status <> 'cancelada'),
entries AS (
    SELECT client_id, date_trunc('month', issue_date)::DATE AS month, total AS invoiced, 0 AS paid
    FROM billed WHERE issue_date <= DATE '2025-12-31'
    UNION ALL
    SELECT client_id, date_trunc('month', updated_at)::DATE, 0, total
    FROM billed WHERE status = 'pagada' AND updated_at::DATE <= DATE '2025-12-31'),
months AS (
    SELECT client_id, unnest(generate_series(min(month), DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month
    FROM entries GROUP BY client_id),
sums AS (
    SELECT m.client_id, m.month, coalesce(sum(e.invoiced), 0) AS invoiced, coalesce(sum(e.paid), 0) AS paid
    FROM months m LEFT JOIN entries e ON e.client_id IS NOT DISTINCT FROM m.client_id AND e.month = m.month
    GROUP BY m.client_id, m.month),
balances AS (
    SELECT *, sum(invoiced - paid) OVER (PARTITION BY client_id ORDER BY month) AS closing FROM sums)
SELECT client_id, month, closing - invoiced + paid AS opening, invoiced, paid, closing FROM balances

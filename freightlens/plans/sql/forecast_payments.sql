WITH paid AS (
    SELECT due_date - issue_date AS terms, CAST(updated_at AS DATE) - issue_date AS taken, CAST(updated_at AS DATE) - due_date AS late
    FROM invoices
    WHERE status = 'pagada' AND created_at < TIMESTAMP '2025-07-01' AND updated_at < TIMESTAMP '2025-07-01'),
usual AS (
    SELECT terms, CAST(floor(median(taken) + 0.5) AS INTEGER) AS taken
    FROM paid WHERE terms BETWEEN 0 AND 365 GROUP BY terms HAVING count(*) >= 20),
overall AS (SELECT CAST(floor(median(late) + 0.5) AS INTEGER) AS late FROM paid)
SELECT i.id AS invoice_id,
       coalesce(i.issue_date + u.taken,
                CASE WHEN o.late IS NOT NULL AND i.due_date IS NOT NULL THEN greatest(i.issue_date, i.due_date + o.late) END,
                i.due_date, i.issue_date, CAST(i.created_at AS DATE)) AS expected_on
FROM invoices i LEFT JOIN usual u ON u.terms = i.due_date - i.issue_date CROSS JOIN overall o
WHERE i.created_at >= TIMESTAMP '2025-07-01'

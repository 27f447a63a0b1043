WITH r AS (
  SELECT DISTINCT ON (seq) *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM change_requests WHERE entity = 'invoice' AND action IN ('set_status') ORDER BY seq),
ok AS (SELECT * FROM r WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
p AS (SELECT target_id, seq, received_at, j->>'status' AS status FROM ok
      WHERE json_type(j, '$.status') = 'VARCHAR' AND j->>'status' IN ('pendiente', 'pagada', 'vencida', 'cancelada')
        AND target_id IN (SELECT id FROM invoices))
SELECT target_id AS id, arg_max(status, seq) AS status, arg_max(received_at, seq) AS updated_at, count(*) AS changes
FROM p GROUP BY target_id

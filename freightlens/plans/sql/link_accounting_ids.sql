WITH r AS (
  SELECT DISTINCT ON (seq) *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM change_requests WHERE entity = 'invoice' AND action IN ('link_accounting') ORDER BY seq),
ok AS (SELECT * FROM r WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
p AS (SELECT target_id, seq, received_at, j->>'quickbooks_id' AS q FROM ok
      WHERE json_type(j, '$.quickbooks_id') = 'VARCHAR' AND length(j->>'quickbooks_id') > 0
        AND target_id IN (SELECT id FROM invoices))
SELECT target_id AS id, arg_max(q, seq) AS quickbooks_id, arg_max(received_at, seq) AS updated_at FROM p GROUP BY target_id

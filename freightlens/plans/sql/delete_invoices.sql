WITH r AS (
  SELECT DISTINCT ON (seq) *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM change_requests WHERE entity = 'invoice' AND action IN ('delete') ORDER BY seq),
ok AS (SELECT * FROM r WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
gone AS (SELECT id, invoice_number FROM invoices WHERE id IN (SELECT target_id FROM ok WHERE target_id IS NOT NULL))
SELECT g.id, g.invoice_number, (SELECT count(*) FROM invoice_items l WHERE l.invoice_id = g.id) AS lines FROM gone g

WITH r AS (
  SELECT DISTINCT ON (seq) *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM change_requests WHERE entity = 'document' AND action IN ('delete') ORDER BY seq),
ok AS (SELECT * FROM r WHERE j IS NOT NULL AND json_type(j) = 'OBJECT')
SELECT d.id, d.shipment_id, d.file_content FROM shipment_documents d
WHERE d.id IN (SELECT target_id FROM ok WHERE target_id IS NOT NULL)

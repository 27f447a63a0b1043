WITH r AS (
  SELECT DISTINCT ON (seq) *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM change_requests WHERE entity = 'subclient' AND action IN ('create') ORDER BY seq),
ok AS (SELECT * FROM r WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
v AS (SELECT *, CASE WHEN json_type(j, '$.client_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                          OR regexp_full_match(coalesce(j->>'client_id', ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
                     THEN TRY_CAST(trim(j->>'client_id') AS DOUBLE) END AS cid FROM ok),
p AS (SELECT * FROM v WHERE cid = floor(cid) AND CAST(cid AS BIGINT) IN (SELECT id FROM client_accounts)
        AND json_type(j, '$.business_name') = 'VARCHAR' AND strlen(j->>'business_name') BETWEEN 3 AND 100)
SELECT (SELECT max(id) FROM subclients) + row_number() OVER (ORDER BY seq) AS id, CAST(cid AS BIGINT) AS client_id,
  coalesce(j->>'name', j->>'business_name') AS name, j->>'business_name' AS business_name, j->>'tax_id' AS tax_id,
  received_at AS created_at, received_at AS updated_at
FROM p

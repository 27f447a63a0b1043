WITH accounts AS (SELECT id, regexp_replace(tax_id, '[^0-9]', '', 'g') AS digits FROM client_accounts),
groups AS (SELECT id, min(id) OVER (PARTITION BY digits) AS kept_id FROM accounts WHERE digits <> '')
SELECT id AS client_id, kept_id,
       (SELECT count(*) FROM shipments s WHERE s.client_id = g.id) AS shipments,
       (SELECT count(*) FROM subclients s WHERE s.client_id = g.id) AS subclients
FROM groups g WHERE id <> kept_id

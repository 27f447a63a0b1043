WITH loose AS (
    SELECT id AS invoice_id, trim(regexp_replace(translate(lower(customer), 'áéíóúüñ', 'aeiouun'), '\s+', ' ', 'g')) AS name
    FROM invoices
    WHERE shipment_id IS NULL
       OR shipment_id NOT IN (SELECT s.id FROM shipments s JOIN client_accounts c ON c.id = s.client_id)),
accounts AS (
    SELECT id, trim(regexp_replace(translate(lower(business_name), 'áéíóúüñ', 'aeiouun'), '\s+', ' ', 'g')) AS name
    FROM client_accounts),
names AS (SELECT DISTINCT name FROM loose WHERE name <> ''),
-- levenshtein counts bytes, so all other characters of more than one byte become one that names do not hold.
near AS (
    SELECT n.name, a.id, levenshtein(regexp_replace(n.name, '[^\x00-\x7F]', '~', 'g'), regexp_replace(a.name, '[^\x00-\x7F]', '~', 'g')) AS distance
    FROM names n JOIN accounts a ON a.name <> '' AND abs(length(a.name) - length(n.name)) <= 2),
ranked AS (SELECT *, rank() OVER (PARTITION BY name ORDER BY distance) AS place FROM near WHERE distance <= 2),
best AS (SELECT name, min(distance) AS distance, count(*) AS candidates, min(id) AS id FROM ranked WHERE place = 1 GROUP BY name)
SELECT invoice_id, distance, coalesce(candidates, 0) AS candidates, CASE WHEN candidates = 1 THEN id END AS client_id
FROM loose LEFT JOIN best USING (name)

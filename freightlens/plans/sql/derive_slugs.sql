SELECT id, business_name,
  regexp_replace(regexp_replace(translate(lower(business_name), 'áéíóúñü', 'aeiounu'), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g') AS slug
FROM client_accounts

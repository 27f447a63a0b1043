SELECT id, client_id, name, business_name, tax_id FROM subclients
WHERE client_id IN (SELECT id FROM client_accounts)
ORDER BY translate(lower(business_name), 'áéíóúüñ', 'aeiouun'), translate(lower(name), 'áéíóúüñ', 'aeiouun'), id

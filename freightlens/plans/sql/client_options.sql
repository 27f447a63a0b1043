SELECT id, business_name FROM client_accounts WHERE status = 'active' ORDER BY translate(lower(business_name), 'áéíóúüñ', 'aeiouun'), id

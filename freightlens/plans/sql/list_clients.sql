SELECT id, business_name, tax_id, email, phone, city, country, credit_limit, status, created_at
FROM client_accounts WHERE contains(translate(lower(business_name), 'áéíóúüñ', 'aeiouun'), 'andina') OR contains(translate(lower(tax_id), 'áéíóúüñ', 'aeiouun'), 'andina')
ORDER BY translate(lower(business_name), 'áéíóúüñ', 'aeiouun'), id

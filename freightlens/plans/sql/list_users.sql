SELECT id, email, firstname, lastname, role, active, created_at FROM app_users
WHERE role = 'transportista' AND active ORDER BY translate(lower(lastname), 'áéíóúüñ', 'aeiouun'), translate(lower(firstname), 'áéíóúüñ', 'aeiouun'), id

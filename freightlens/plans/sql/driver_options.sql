SELECT id, firstname || ' ' || lastname AS name FROM app_users WHERE role = 'transportista' AND active
ORDER BY translate(lower(firstname || ' ' || lastname), 'áéíóúüñ', 'aeiouun') NULLS FIRST, id

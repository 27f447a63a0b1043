SELECT id, description, is_default FROM item_descriptions ORDER BY is_default DESC, translate(lower(description), 'áéíóúüñ', 'aeiouun'), id

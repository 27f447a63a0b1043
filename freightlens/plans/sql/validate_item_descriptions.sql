SELECT id, 'description' AS field, 'required' AS rule FROM item_descriptions WHERE description IS NULL
UNION ALL SELECT id, 'description', 'min' FROM item_descriptions WHERE description IS NOT NULL AND (strlen(description) < 2)
UNION ALL SELECT id, 'description', 'max' FROM item_descriptions WHERE description IS NOT NULL AND (strlen(description) > 100)

SELECT id, 'business_name' AS field, 'required' AS rule FROM client_accounts WHERE business_name IS NULL
UNION ALL SELECT id, 'business_name', 'min' FROM client_accounts WHERE business_name IS NOT NULL AND (strlen(business_name) < 3)
UNION ALL SELECT id, 'business_name', 'max' FROM client_accounts WHERE business_name IS NOT NULL AND (strlen(business_name) > 100)
UNION ALL SELECT id, 'tax_id' AS field, 'required' AS rule FROM client_accounts WHERE tax_id IS NULL
UNION ALL SELECT id, 'tax_id', 'min' FROM client_accounts WHERE tax_id IS NOT NULL AND (strlen(tax_id) < 8)
UNION ALL SELECT id, 'tax_id', 'max' FROM client_accounts WHERE tax_id IS NOT NULL AND (strlen(tax_id) > 20)
UNION ALL SELECT c.id, 'tax_id', 'unique' FROM client_accounts c WHERE EXISTS (SELECT 1 FROM client_accounts o WHERE o.tax_id = c.tax_id AND o.id < c.id)

SELECT id, CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 10 THEN '(' || substring(regexp_replace(phone, '[^0-9]', '', 'g'), 1, 3) || ') ' || substring(regexp_replace(phone, '[^0-9]', '', 'g'), 4, 3) || '-' || substring(regexp_replace(phone, '[^0-9]', '', 'g'), 7, 4) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END AS phone, CASE WHEN length(regexp_replace(contact_phone, '[^0-9]', '', 'g')) = 10 THEN '(' || substring(regexp_replace(contact_phone, '[^0-9]', '', 'g'), 1, 3) || ') ' || substring(regexp_replace(contact_phone, '[^0-9]', '', 'g'), 4, 3) || '-' || substring(regexp_replace(contact_phone, '[^0-9]', '', 'g'), 7, 4) ELSE regexp_replace(contact_phone, '[^0-9]', '', 'g') END AS contact_phone, regexp_replace(tax_id, '[^0-9+\-]', '', 'g') AS tax_id FROM client_accounts

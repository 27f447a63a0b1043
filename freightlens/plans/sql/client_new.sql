SELECT id, business_name, created_at FROM client_accounts
WHERE created_at >= TIMESTAMP '2024-01-01 00:00:00' AND created_at <= TIMESTAMP '2024-12-31 00:00:00'
ORDER BY created_at DESC, id DESC

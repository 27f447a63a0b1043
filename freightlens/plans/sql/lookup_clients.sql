SELECT * FROM client_accounts
WHERE id IN (SELECT target_id FROM change_requests WHERE entity = 'client' AND target_id IS NOT NULL)

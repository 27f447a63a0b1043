SELECT id, email, firstname, lastname, role, active, created_at FROM app_users
WHERE id IN (SELECT target_id FROM change_requests WHERE entity = 'user' AND target_id IS NOT NULL)

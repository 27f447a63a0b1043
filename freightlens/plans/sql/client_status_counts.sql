SELECT status, count(*) AS count FROM client_accounts GROUP BY status

SELECT role, count(*) AS count FROM app_users WHERE active GROUP BY role

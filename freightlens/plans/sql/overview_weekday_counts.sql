SELECT CAST(dayofweek(s.created_at) + 1 AS INTEGER) AS day_number, dayname(s.created_at) AS day_name, count(*) AS count
FROM shipments s WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00' GROUP BY 1, 2 ORDER BY 1

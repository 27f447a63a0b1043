WITH s AS (SELECT * FROM shipments s WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00'),
g AS (SELECT status, count(*) AS count FROM s GROUP BY status)
SELECT status, count,
  CAST(CAST(((2 * CAST(count AS HUGEINT) * 1000 + (SELECT count(*) FROM s)) // (2 * (SELECT count(*) FROM s))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,1)) AS percentage
FROM g

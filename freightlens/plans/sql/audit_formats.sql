WITH r AS (SELECT body, json_valid(body) AS ok,
   CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS j FROM change_requests),
d AS (SELECT ok,
   CASE WHEN json_type(j, '$.issue_date') = 'VARCHAR' THEN j->>'issue_date' END AS issue_date,
   CASE WHEN json_type(j, '$.due_date') = 'VARCHAR' THEN j->>'due_date' END AS due_date FROM r)
SELECT 'body' AS "column", 'json' AS "check", count(*) AS checked, count(*) FILTER (WHERE NOT ok) AS invalid FROM d
UNION ALL
SELECT 'issue_date', 'date', count(issue_date),
  count(*) FILTER (WHERE issue_date IS NOT NULL AND coalesce(strftime(try_strptime(issue_date, '%Y-%m-%d'), '%Y-%m-%d') <> issue_date, true)) FROM d
UNION ALL
SELECT 'due_date', 'date', count(due_date),
  count(*) FILTER (WHERE due_date IS NOT NULL AND coalesce(strftime(try_strptime(due_date, '%Y-%m-%d'), '%Y-%m-%d') <> due_date, true)) FROM d

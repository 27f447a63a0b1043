SELECT id, replace(replace(replace(replace(replace(regexp_replace(comments, '<[^>]*>?', '', 'g'),
  '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#039;') AS comments
FROM shipments WHERE comments IS NOT NULL

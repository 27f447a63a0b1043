SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name, length AS size FROM stored_files
WHERE regexp_matches(lower(path), '\.pdf$')

SELECT id, CASE WHEN firstname IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(lower(replace(firstname, ',', ''))) + 1), lambda i: CASE WHEN (i = 1 OR regexp_full_match(substring(lower(replace(firstname, ',', '')), i - 1, 1), '\s')) AND regexp_full_match(substring(lower(replace(firstname, ',', '')), i, 1), '[a-z]') THEN upper(substring(lower(replace(firstname, ',', '')), i, 1)) ELSE substring(lower(replace(firstname, ',', '')), i, 1) END), '') END AS firstname, CASE WHEN lastname IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(lower(replace(lastname, ',', ''))) + 1), lambda i: CASE WHEN (i = 1 OR regexp_full_match(substring(lower(replace(lastname, ',', '')), i - 1, 1), '\s')) AND regexp_full_match(substring(lower(replace(lastname, ',', '')), i, 1), '[a-z]') THEN upper(substring(lower(replace(lastname, ',', '')), i, 1)) ELSE substring(lower(replace(lastname, ',', '')), i, 1) END), '') END AS lastname FROM app_users

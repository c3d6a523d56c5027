SELECT coalesce(art_name, '') AS art_name FROM artists WHERE NOT regexp_matches(coalesce(art_name, ''), '[\r\n]')

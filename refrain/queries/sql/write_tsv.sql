SELECT * REPLACE (coalesce(album_title, '') AS album_title, coalesce(genre, '') AS genre)
FROM albums
WHERE NOT regexp_matches(concat(album_title, genre), '[\t\r\n]')

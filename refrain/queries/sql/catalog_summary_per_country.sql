SELECT
    country,
    count(DISTINCT artist_id) AS n_artists,
    count(DISTINCT album_id) AS n_albums,
    count(DISTINCT genre) AS n_genres,
    min(year_of_pub) AS min_year_of_pub,
    max(year_of_pub) AS max_year_of_pub,
    min(year_of_birth) AS min_year_of_birth,
    max(year_of_birth) AS max_year_of_birth
FROM (SELECT DISTINCT artist_id, country, year_of_birth FROM artists WHERE country IS NOT NULL)
LEFT JOIN albums USING (artist_id)
GROUP BY country

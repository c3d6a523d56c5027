WITH directory AS (
    SELECT artist_id, min(art_name) AS art_name, min(country) AS country FROM artists GROUP BY artist_id
)
SELECT
    ['country_genre', 'country', 'genre', 'total'][grouping(country, genre) + 1] AS breakdown,
    country,
    genre,
    count(*) AS n_albums,
    coalesce(sum(num_of_sales), 0)::BIGINT AS total_sales
FROM albums LEFT JOIN directory USING (artist_id)
GROUP BY CUBE (country, genre)

WITH directory AS (
    SELECT artist_id, min(art_name) AS art_name, min(country) AS country FROM artists GROUP BY artist_id
),
counts AS (
    SELECT artist_id, genre, year_of_pub, count(*) AS n FROM albums GROUP BY artist_id, genre, year_of_pub
),
scores AS (
    SELECT other.artist_id, sum(least(given.n, other.n))::BIGINT AS score
    FROM counts AS given JOIN counts AS other USING (genre, year_of_pub)
    WHERE given.artist_id = 2 AND other.artist_id <> 2
    GROUP BY other.artist_id
)
SELECT row_number() OVER (ORDER BY score DESC, artist_id)::INTEGER AS place, artist_id, art_name, score
FROM scores LEFT JOIN directory USING (artist_id)
QUALIFY place <= 10

WITH scored AS (
    SELECT
        *,
        CASE WHEN isfinite(rolling_stone_critic) AND isfinite(mtv_critic) AND isfinite(music_maniac_critic)
            THEN (rolling_stone_critic + mtv_critic + music_maniac_critic) / 3
        END AS avg_score
    FROM albums
),
directory AS (
    SELECT artist_id, min(art_name) AS art_name, min(country) AS country FROM artists GROUP BY artist_id
)
SELECT
    album_id, scored.artist_id, genre, year_of_pub, num_of_sales, avg_score,
    directory.artist_id IS NOT NULL AS artist_known, art_name, country
FROM scored LEFT JOIN directory ON scored.artist_id = directory.artist_id

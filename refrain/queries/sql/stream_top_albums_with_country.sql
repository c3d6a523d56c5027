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
    row_number() OVER (ORDER BY avg_score DESC, album_id, artist_id NULLS LAST)::INTEGER AS place,
    album_id,
    avg_score,
    country
FROM scored LEFT JOIN directory USING (artist_id)
WHERE avg_score IS NOT NULL
QUALIFY place <= 10

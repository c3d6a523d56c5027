WITH scored AS (
    SELECT
        *,
        CASE WHEN isfinite(rolling_stone_critic) AND isfinite(mtv_critic) AND isfinite(music_maniac_critic)
            THEN (rolling_stone_critic + mtv_critic + music_maniac_critic) / 3
        END AS avg_score
    FROM albums
)
SELECT
    genre,
    row_number() OVER (PARTITION BY genre ORDER BY avg_score DESC, album_id)::INTEGER AS place,
    album_id,
    avg_score
FROM (SELECT genre, album_id, max(avg_score) AS avg_score FROM scored GROUP BY genre, album_id)
WHERE avg_score IS NOT NULL
QUALIFY place <= 10

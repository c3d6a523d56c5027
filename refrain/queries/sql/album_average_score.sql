WITH scored AS (
    SELECT
        *,
        CASE WHEN isfinite(rolling_stone_critic) AND isfinite(mtv_critic) AND isfinite(music_maniac_critic)
            THEN (rolling_stone_critic + mtv_critic + music_maniac_critic) / 3
        END AS avg_score
    FROM albums
)
SELECT album_id, artist_id, avg_score FROM scored

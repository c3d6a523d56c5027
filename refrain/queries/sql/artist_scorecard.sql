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
    artist_id,
    art_name,
    country,
    count(album_id) AS n_albums,
    coalesce(sum(num_of_sales), 0)::BIGINT AS total_sales,
    min(year_of_pub) AS first_year,
    max(year_of_pub) AS last_year,
    avg(mtv_critic) FILTER (isfinite(mtv_critic)) AS avg_mtv,
    max(avg_score) AS best_avg_score,
    count(*) FILTER (mtv_critic = 5) AS n_top_mtv
FROM directory LEFT JOIN scored USING (artist_id)
GROUP BY artist_id, art_name, country

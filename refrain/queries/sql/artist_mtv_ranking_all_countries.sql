WITH listings AS (
    SELECT country, artist_id, min(art_name) AS art_name
    FROM artists
    WHERE country IS NOT NULL
    GROUP BY country, artist_id
),
means AS (
    SELECT artist_id, count(*) AS n_scores, avg(mtv_critic) AS avg_mtv
    FROM albums
    WHERE isfinite(mtv_critic)
    GROUP BY artist_id
)
SELECT
    country, artist_id, art_name, n_scores, avg_mtv,
    row_number() OVER (PARTITION BY country ORDER BY avg_mtv DESC, artist_id) AS place
FROM listings JOIN means USING (artist_id)

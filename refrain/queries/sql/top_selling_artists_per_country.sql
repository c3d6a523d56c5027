WITH directory AS (
    SELECT artist_id, min(art_name) AS art_name, min(country) AS country FROM artists GROUP BY artist_id
),
sales AS (
    SELECT artist_id, sum(num_of_sales) AS total_sales FROM albums GROUP BY artist_id
)
SELECT
    country,
    row_number() OVER (PARTITION BY country ORDER BY total_sales DESC, artist_id)::INTEGER AS place,
    artist_id,
    art_name,
    total_sales::BIGINT AS total_sales
FROM directory JOIN sales USING (artist_id)
WHERE country IS NOT NULL AND total_sales IS NOT NULL
QUALIFY place <= 10

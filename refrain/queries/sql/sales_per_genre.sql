WITH accepted_albums AS (
    SELECT
        f[4] AS genre,
        TRY_CAST(trim(f[7]) AS BIGINT) AS num_of_sales
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM album_lines)
    WHERE len(f) >= 4
        AND regexp_full_match(f[7], ' *[+-]?[0-9]{1,18} *')
)
SELECT row_number() OVER (ORDER BY total_sales DESC, genre) AS place, genre, total_sales
FROM (SELECT genre, sum(num_of_sales)::BIGINT AS total_sales FROM accepted_albums GROUP BY genre)

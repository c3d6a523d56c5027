WITH newest_albums AS (
    SELECT
        TRY_CAST(trim(f[1]) AS BIGINT) AS album_id,
        TRY_CAST(trim(f[2]) AS BIGINT) AS artist_id,
        f[4] AS genre,
        TRY_CAST(trim(f[7]) AS BIGINT) AS num_of_sales
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM album_lines)
    WHERE len(f) >= 10
        AND regexp_full_match(f[1], ' *[+-]?[0-9]{1,18} *')
        AND regexp_full_match(f[2], '( *[+-]?[0-9]{1,18} *)?')
        AND regexp_full_match(f[5], '( *[+-]?[0-9]{1,9} *)?')
        AND regexp_full_match(f[6], '( *[+-]?[0-9]{1,9} *)?')
        AND regexp_full_match(f[7], '( *[+-]?[0-9]{1,18} *)?')
        AND regexp_full_match(f[8], '( *[+-]?[0-9]{1,18}([.][0-9]+)? *)?')
        AND regexp_full_match(f[9], '( *[+-]?[0-9]{1,18}([.][0-9]+)? *)?')
        AND regexp_full_match(f[10], '( *[+-]?[0-9]{1,18}([.][0-9]+)? *)?')
    QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY exported_at DESC, line_id DESC) = 1
),
newest_artists AS (
    SELECT TRY_CAST(trim(f[1]) AS BIGINT) AS artist_id, f[6] AS country
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM artist_lines)
    WHERE len(f) >= 9
        AND regexp_full_match(f[1], ' *[+-]?[0-9]{1,18} *')
        AND regexp_full_match(f[5], '( *[+-]?[0-9]{1,9} *)?')
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY exported_at DESC, line_id DESC) = 1
),
dated_albums AS (
    SELECT false AS is_new, artist_id, genre, num_of_sales FROM albums
    UNION ALL
    SELECT true, artist_id, genre, num_of_sales FROM albums ANTI JOIN newest_albums USING (album_id)
    UNION ALL
    SELECT true, artist_id, genre, num_of_sales FROM newest_albums
),
dated_artists AS (
    SELECT false AS is_new, artist_id, country FROM artists
    UNION ALL
    SELECT true, artist_id, country FROM artists ANTI JOIN newest_artists USING (artist_id)
    UNION ALL
    SELECT true, artist_id, country FROM newest_artists
),
countries AS (SELECT is_new, artist_id, min(country) AS country FROM dated_artists GROUP BY is_new, artist_id)
SELECT
    country,
    genre,
    count(*) FILTER (NOT is_new) AS old_albums,
    count(*) FILTER (is_new) AS new_albums,
    coalesce(sum(num_of_sales) FILTER (NOT is_new), 0)::BIGINT AS old_sales,
    coalesce(sum(num_of_sales) FILTER (is_new), 0)::BIGINT AS new_sales
FROM dated_albums LEFT JOIN countries USING (is_new, artist_id)
GROUP BY country, genre
HAVING old_albums <> new_albums OR old_sales <> new_sales

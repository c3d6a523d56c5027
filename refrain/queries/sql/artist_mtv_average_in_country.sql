WITH accepted_albums AS (
    SELECT
        TRY_CAST(trim(f[2]) AS BIGINT) AS artist_id,
        TRY_CAST(trim(f[9]) AS DOUBLE) AS mtv_critic
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM album_lines)
    WHERE regexp_full_match(f[2], ' *[+-]?[0-9]{1,18} *')
        AND regexp_full_match(f[9], ' *[+-]?[0-9]{1,18}([.][0-9]+)? *')
),
accepted_artists AS (
    SELECT
        TRY_CAST(trim(f[1]) AS BIGINT) AS artist_id,
        f[3] AS art_name,
        f[6] AS country
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM artist_lines)
    WHERE regexp_full_match(f[1], ' *[+-]?[0-9]{1,18} *')
        AND len(f) >= 3
        AND len(f) >= 6
),
residents AS (
    SELECT artist_id, min(art_name) AS art_name FROM accepted_artists WHERE country = 'Norway' GROUP BY artist_id
)
SELECT artist_id, art_name, 'Norway' AS country, avg(mtv_critic) AS avg_mtv
FROM residents JOIN accepted_albums USING (artist_id)
GROUP BY artist_id, art_name

WITH accepted_albums AS (
    SELECT
        TRY_CAST(trim(f[1]) AS BIGINT) AS album_id,
        TRY_CAST(trim(f[2]) AS BIGINT) AS artist_id
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM album_lines)
    WHERE regexp_full_match(f[1], ' *[+-]?[0-9]{1,18} *')
        AND regexp_full_match(f[2], ' *[+-]?[0-9]{1,18} *')
)
SELECT row_number() OVER (ORDER BY n_albums DESC, artist_id) AS place, artist_id, n_albums
FROM (SELECT artist_id, count(*) AS n_albums FROM accepted_albums GROUP BY artist_id)

WITH accepted_albums AS (
    SELECT
        TRY_CAST(trim(f[1]) AS BIGINT) AS album_id,
        TRY_CAST(trim(f[2]) AS BIGINT) AS artist_id,
        TRY_CAST(trim(f[9]) AS DOUBLE) AS mtv_critic
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM album_lines)
    WHERE regexp_full_match(f[1], ' *[+-]?[0-9]{1,18} *')
        AND regexp_full_match(f[2], ' *[+-]?[0-9]{1,18} *')
        AND regexp_full_match(f[9], ' *[+-]?[0-9]{1,18}([.][0-9]+)? *')
),
accepted_artists AS (
    SELECT
        TRY_CAST(trim(f[1]) AS BIGINT) AS artist_id,
        f[3] AS art_name
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM artist_lines)
    WHERE regexp_full_match(f[1], ' *[+-]?[0-9]{1,18} *')
        AND len(f) >= 3
),
praised AS (
    SELECT DISTINCT art_name
    FROM accepted_artists
    WHERE artist_id IN (SELECT artist_id FROM accepted_albums WHERE mtv_critic = 5)
)
SELECT row_number() OVER (ORDER BY art_name) AS place, art_name FROM praised

WITH sound_albums AS (
    SELECT
        line_id,
        exported_at,
        TRY_CAST(trim(f[1]) AS BIGINT) AS album_id,
        TRY_CAST(trim(f[2]) AS BIGINT) AS artist_id,
        f[3] AS album_title,
        f[4] AS genre,
        TRY_CAST(trim(f[5]) AS INTEGER) AS year_of_pub,
        TRY_CAST(trim(f[6]) AS INTEGER) AS num_of_tracks,
        TRY_CAST(trim(f[7]) AS BIGINT) AS num_of_sales,
        TRY_CAST(trim(f[8]) AS DOUBLE) AS rolling_stone_critic,
        TRY_CAST(trim(f[9]) AS DOUBLE) AS mtv_critic,
        TRY_CAST(trim(f[10]) AS DOUBLE) AS music_maniac_critic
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
)
SELECT * EXCLUDE (exported_at) FROM sound_albums

WITH accepted_albums AS (
    SELECT
        TRY_CAST(trim(f[1]) AS BIGINT) AS album_id,
        TRY_CAST(trim(f[2]) AS BIGINT) AS artist_id,
        TRY_CAST(trim(f[8]) AS DOUBLE) AS rolling_stone_critic,
        TRY_CAST(trim(f[9]) AS DOUBLE) AS mtv_critic,
        TRY_CAST(trim(f[10]) AS DOUBLE) AS music_maniac_critic
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM album_lines)
    WHERE regexp_full_match(f[1], ' *[+-]?[0-9]{1,18} *')
        AND regexp_full_match(f[2], ' *[+-]?[0-9]{1,18} *')
        AND regexp_full_match(f[8], ' *[+-]?[0-9]{1,18}([.][0-9]+)? *')
        AND regexp_full_match(f[9], ' *[+-]?[0-9]{1,18}([.][0-9]+)? *')
        AND regexp_full_match(f[10], ' *[+-]?[0-9]{1,18}([.][0-9]+)? *')
),
accepted_artists AS (
    SELECT
        TRY_CAST(trim(f[1]) AS BIGINT) AS artist_id,
        f[6] AS country
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM artist_lines)
    WHERE regexp_full_match(f[1], ' *[+-]?[0-9]{1,18} *')
        AND len(f) >= 6
),
best AS (
    SELECT album_id, artist_id, (rolling_stone_critic + mtv_critic + music_maniac_critic) / 3 AS avg_score
    FROM accepted_albums
    ORDER BY avg_score DESC, album_id, artist_id
    LIMIT 10
)
SELECT album_id, avg_score, country FROM best JOIN accepted_artists USING (artist_id)

WITH accepted_albums AS (
    SELECT
        TRY_CAST(trim(f[1]) AS BIGINT) AS album_id,
        TRY_CAST(trim(f[8]) AS DOUBLE) AS rolling_stone_critic,
        TRY_CAST(trim(f[9]) AS DOUBLE) AS mtv_critic,
        TRY_CAST(trim(f[10]) AS DOUBLE) AS music_maniac_critic
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM album_lines)
    WHERE regexp_full_match(f[1], ' *[+-]?[0-9]{1,18} *')
        AND regexp_full_match(f[8], ' *[+-]?[0-9]{1,18}([.][0-9]+)? *')
        AND regexp_full_match(f[9], ' *[+-]?[0-9]{1,18}([.][0-9]+)? *')
        AND regexp_full_match(f[10], ' *[+-]?[0-9]{1,18}([.][0-9]+)? *')
)
SELECT row_number() OVER (ORDER BY avg_score DESC, album_id)::INTEGER AS place, album_id, avg_score
FROM (SELECT album_id, (rolling_stone_critic + mtv_critic + music_maniac_critic) / 3 AS avg_score FROM accepted_albums)
QUALIFY place <= 10

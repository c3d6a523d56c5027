WITH sound_artists AS (
    SELECT
        line_id,
        exported_at,
        TRY_CAST(trim(f[1]) AS BIGINT) AS artist_id,
        f[2] AS real_name,
        f[3] AS art_name,
        f[4] AS role,
        TRY_CAST(trim(f[5]) AS INTEGER) AS year_of_birth,
        f[6] AS country,
        f[7] AS city,
        f[8] AS email,
        f[9] AS zip_code
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM artist_lines)
    WHERE len(f) >= 9
        AND regexp_full_match(f[1], ' *[+-]?[0-9]{1,18} *')
        AND regexp_full_match(f[5], '( *[+-]?[0-9]{1,9} *)?')
)
SELECT * EXCLUDE (exported_at) FROM sound_artists

WITH accepted_artists AS (
    SELECT
        line_id,
        exported_at,
        TRY_CAST(trim(f[1]) AS BIGINT) AS artist_id,
        f[6] AS country
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM artist_lines)
    WHERE regexp_full_match(f[1], ' *[+-]?[0-9]{1,18} *')
        AND len(f) >= 6
),
newest AS (
    SELECT country
    FROM accepted_artists
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY exported_at DESC, line_id DESC) = 1
)
SELECT country, count(*) AS n_artists FROM newest GROUP BY country

WITH accepted_artists AS (
    SELECT
        TRY_CAST(trim(f[5]) AS INTEGER) AS year_of_birth
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM artist_lines)
    WHERE regexp_full_match(f[5], ' *[+-]?[0-9]{1,9} *')
)
SELECT max(year_of_birth) AS max_year_of_birth FROM accepted_artists

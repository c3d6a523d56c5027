WITH accepted_albums AS (
    SELECT
        TRY_CAST(trim(f[5]) AS INTEGER) AS year_of_pub
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM album_lines)
    WHERE regexp_full_match(f[5], ' *[+-]?[0-9]{1,9} *')
)
SELECT max(year_of_pub) AS max_year_of_pub FROM accepted_albums

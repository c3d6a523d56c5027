WITH accepted_albums AS (
    SELECT
        f[4] AS genre
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM album_lines)
    WHERE len(f) >= 4
)
SELECT DISTINCT genre FROM accepted_albums

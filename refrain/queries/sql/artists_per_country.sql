WITH accepted_artists AS (
    SELECT
        f[6] AS country
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM artist_lines)
    WHERE len(f) >= 6
)
SELECT row_number() OVER (ORDER BY n_artists DESC, country) AS place, country, n_artists
FROM (SELECT country, count(*) AS n_artists FROM accepted_artists GROUP BY country)

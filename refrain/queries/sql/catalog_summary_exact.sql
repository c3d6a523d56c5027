SELECT
    (SELECT count(DISTINCT artist_id) FROM artists) AS distinct_artists,
    (SELECT count(DISTINCT album_id) FROM albums) AS distinct_albums,
    (SELECT count(DISTINCT genre) FROM albums) AS distinct_genres,
    (SELECT count(DISTINCT country) FROM artists) AS distinct_countries,
    (SELECT min(year_of_pub) FROM albums) AS min_year_of_pub,
    (SELECT max(year_of_pub) FROM albums) AS max_year_of_pub,
    (SELECT min(year_of_birth) FROM artists) AS min_year_of_birth,
    (SELECT max(year_of_birth) FROM artists) AS max_year_of_birth

WITH album_versions AS (
    SELECT
        album_id, artist_id, album_title, genre, year_of_pub, num_of_tracks, num_of_sales,
        rolling_stone_critic, mtv_critic, music_maniac_critic, count(*) AS n
    FROM albums
    GROUP BY ALL
),
artist_versions AS (
    SELECT
        artist_id, real_name, art_name, role, year_of_birth, country, city, email, zip_code, count(*) AS n
    FROM artists
    GROUP BY ALL
)
SELECT 'repeated_album_id' AS finding, album_id AS entity_id, sum(n)::BIGINT AS n_rows, count(*) AS n_versions
FROM album_versions GROUP BY album_id HAVING sum(n) > 1
UNION ALL
SELECT 'repeated_artist_id', artist_id, sum(n)::BIGINT, count(*)
FROM artist_versions GROUP BY artist_id HAVING sum(n) > 1
UNION ALL
SELECT 'unknown_artist', artist_id, sum(n)::BIGINT, count(*)
FROM album_versions ANTI JOIN artists USING (artist_id) WHERE artist_id IS NOT NULL GROUP BY artist_id
UNION ALL
SELECT 'album_without_artist', album_id, sum(n)::BIGINT, count(*)
FROM album_versions WHERE artist_id IS NULL GROUP BY album_id
UNION ALL
SELECT 'artist_without_albums', artist_id, sum(n)::BIGINT, count(*)
FROM artist_versions ANTI JOIN albums USING (artist_id) GROUP BY artist_id

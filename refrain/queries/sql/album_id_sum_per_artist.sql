SELECT row_number() OVER (ORDER BY album_id_sum DESC, artist_id) AS place, artist_id, album_id_sum
FROM (SELECT artist_id, sum(album_id)::DECIMAL(38, 0) AS album_id_sum FROM albums GROUP BY artist_id)
WHERE artist_id IS NOT NULL

SELECT artist_id, artist_latitude AS latitude, artist_longitude AS longitude
FROM staging_songs
WHERE artist_latitude BETWEEN -90 AND 90 AND artist_longitude BETWEEN -180 AND 180
GROUP BY artist_id, latitude, longitude
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, latitude, longitude) = 1

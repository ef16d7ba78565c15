WITH dimensions(dimension, key_value, v) AS (
    SELECT 'users', userid, [firstname, lastname, gender, level] FROM staging_events WHERE userid IS NOT NULL
    UNION ALL
    SELECT 'song', song_id, [title, artist_id, year::VARCHAR, IF(duration = 0, 0, duration)::VARCHAR] FROM staging_songs
    UNION ALL
    SELECT 'artist', artist_id,
           [artist_name, artist_location, IF(artist_latitude = 0, 0, artist_latitude)::VARCHAR,
            IF(artist_longitude = 0, 0, artist_longitude)::VARCHAR]
    FROM staging_songs
)
SELECT dimension, key_value, count(*) AS row_count, count(DISTINCT v) AS versions,
       (count(DISTINCT [v[1]]) > 1)::INT + (count(DISTINCT [v[2]]) > 1)::INT
     + (count(DISTINCT [v[3]]) > 1)::INT + (count(DISTINCT [v[4]]) > 1)::INT AS conflicting_columns
FROM dimensions
GROUP BY ALL
HAVING count(*) > 1

-- uses: checked_lines
SELECT v[1] AS artist_id, TRY_CAST(v[2] AS DOUBLE) AS artist_latitude, v[3] AS artist_location,
       TRY_CAST(v[4] AS DOUBLE) AS artist_longitude, v[5] AS artist_name, TRY_CAST(v[6] AS DOUBLE) AS duration,
       TRY_CAST(v[7] AS INT) AS num_songs, v[8] AS song_id, v[9] AS title, TRY_CAST(v[10] AS INT) AS year
FROM checked_lines
WHERE target_table = 'staging_songs' AND NOT is_rejected

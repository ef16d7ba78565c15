-- uses: user_events
SELECT song_id AS from_song_id, lead(song_id) OVER (PARTITION BY userid, sessionid ORDER BY ms, song_id) AS to_song_id
FROM (SELECT DISTINCT * FROM user_events WHERE page = 'NextSong' AND sessionid IS NOT NULL)
JOIN (SELECT title, artist_name, duration, min(song_id) AS song_id FROM staging_songs GROUP BY ALL)
  ON song = title AND artist = artist_name AND seconds = duration

-- uses: enlarged_events, stage_songs
SELECT s.song_id, by_artist.artist_name, by_song.title AS song_name, count(*) AS times_played
FROM enlarged_events e
JOIN stage_songs s ON s.title = e.song AND s.artist_name = e.artist AND s.duration = e.seconds
JOIN stage_songs by_artist ON by_artist.artist_id = s.artist_id
LEFT JOIN stage_songs by_song ON by_song.song_id = s.song_id
WHERE is_delivered AND page = 'NextSong' AND userid IS NOT NULL AND sessionid IS NOT NULL AND ms IS NOT NULL
GROUP BY ALL
ORDER BY 1 DESC, 2 NULLS LAST, 3 NULLS LAST
LIMIT 100

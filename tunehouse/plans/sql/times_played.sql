-- uses: all_plays
SELECT play.song_id, by_artist.artist_name, by_song.title AS song_name, count(*) AS times_played
FROM all_plays play
JOIN staging_songs by_artist USING (artist_id)
LEFT JOIN staging_songs by_song ON by_song.song_id = play.song_id
GROUP BY ALL
ORDER BY 1 DESC, 2 NULLS LAST, 3 NULLS LAST
LIMIT 100

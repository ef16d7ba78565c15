-- uses: parsed_events
SELECT song_id, count(ms) AS plays, count(DISTINCT nullif(userid, '')) AS listeners,
       date_trunc('second', min(event_time)) AS first_played, date_trunc('second', max(event_time)) AS last_played
FROM (SELECT DISTINCT song_id, title, artist_name, duration FROM staging_songs)
LEFT JOIN (
    FROM parsed_events WHERE page = 'NextSong' AND userid IS NOT NULL AND sessionid IS NOT NULL AND ms IS NOT NULL
) ON song = title AND artist = artist_name AND seconds = duration
GROUP BY song_id

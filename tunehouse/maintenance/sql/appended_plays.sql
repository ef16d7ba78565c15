-- uses: enlarged_events, stage_songs
WITH staged AS (SELECT * EXCLUDE (is_delivered) FROM enlarged_events WHERE NOT is_delivered),
unseen AS (SELECT * EXCLUDE (is_delivered) FROM enlarged_events EXCEPT FROM staged),
listens AS (SELECT *, false AS is_new FROM staged UNION ALL SELECT *, true FROM unseen),
songs AS (
    SELECT *, false AS is_new FROM staging_songs
    UNION ALL BY NAME
    SELECT DISTINCT *, true AS is_new FROM stage_songs WHERE song_id NOT IN (SELECT song_id FROM staging_songs)
)
SELECT date_trunc('second', event_time) AS start_time, userid AS user_id, level, song_id, artist_id,
       sessionid AS session_id, location, useragent AS user_agent, IF(e.is_new, 'new_event', 'late_song') AS origin
FROM listens e JOIN songs s ON s.title = e.song AND s.artist_name = e.artist AND s.duration = e.seconds
WHERE (e.is_new OR s.is_new) AND page = 'NextSong' AND userid IS NOT NULL AND sessionid IS NOT NULL AND ms IS NOT NULL

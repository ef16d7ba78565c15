-- uses: parsed_events
SELECT e.ts, e.ms, date_trunc('second', e.event_time) AS start_time, e.userid AS user_id, e.level,
       e.sessionid AS session_id, e.location, e.useragent AS user_agent, s.*
FROM parsed_events e
JOIN staging_songs s ON s.title = e.song AND s.artist_name = e.artist AND s.duration = e.seconds
WHERE e.page = 'NextSong' AND e.userid IS NOT NULL

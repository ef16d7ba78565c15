-- uses: parsed_events
SELECT artist, song, count(*) AS events, count(DISTINCT nullif(userid, '')) AS listeners,
       min(event_time)::DATE AS first_date, max(event_time)::DATE AS last_date,
       EXISTS (FROM staging_songs WHERE artist_name = artist) AS artist_known
FROM parsed_events
WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
  AND NOT EXISTS (FROM staging_songs WHERE artist_name = artist AND title = song)
GROUP BY artist, song

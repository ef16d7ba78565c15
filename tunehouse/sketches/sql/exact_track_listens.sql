SELECT artist, song, count(*) AS listens
FROM staging_events
WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
GROUP BY ALL

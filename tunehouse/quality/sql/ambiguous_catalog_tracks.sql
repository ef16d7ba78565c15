-- uses: parsed_events
WITH tracks AS (
    SELECT title, artist_name, duration, count(*) AS catalog_rows, count(DISTINCT song_id) AS song_ids,
           min(song_id) AS first_song_id
    FROM staging_songs
    WHERE title IS NOT NULL AND artist_name IS NOT NULL AND isfinite(duration)
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT tracks.*, count(userid) AS events, count(userid) * (max(catalog_rows) - 1) AS extra_plays
FROM tracks
LEFT JOIN parsed_events ON song = title AND artist = artist_name AND seconds = duration AND page = 'NextSong'
GROUP BY ALL

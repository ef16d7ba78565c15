-- uses: enlarged_events, stage_songs
WITH sided_events AS (
    SELECT *, false AS is_new FROM enlarged_events WHERE NOT is_delivered
    UNION ALL SELECT *, true FROM enlarged_events
),
sided_songs AS (
    SELECT *, false AS is_new FROM staging_songs
    UNION ALL SELECT *, true FROM stage_songs
    UNION ALL SELECT *, true FROM staging_songs WHERE song_id NOT IN (SELECT song_id FROM stage_songs)
),
facts AS (
    SELECT is_new, date_trunc('second', event_time) AS start, userid, level, song_id, artist_id, sessionid, location, useragent
    FROM sided_events e JOIN sided_songs s USING (is_new)
    WHERE s.title = e.song AND s.artist_name = e.artist AND s.duration = e.seconds
      AND page = 'NextSong' AND userid IS NOT NULL AND sessionid IS NOT NULL AND ms IS NOT NULL
),
copies(table_name, key_value, every, newer) AS (
    SELECT 'songplay', song_id, count(*), count(*) FILTER (is_new) FROM facts
    GROUP BY start, userid, level, song_id, artist_id, sessionid, location, useragent
    UNION ALL
    SELECT 'users', userid, count(*), count(*) FILTER (is_new) FROM sided_events WHERE userid IS NOT NULL
    GROUP BY userid, firstname, lastname, gender, level
    UNION ALL
    SELECT 'song', song_id, count(*), count(*) FILTER (is_new) FROM sided_songs
    GROUP BY song_id, title, artist_id, year, duration
    UNION ALL
    SELECT 'artist', artist_id, count(*), count(*) FILTER (is_new) FROM sided_songs
    GROUP BY artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    UNION ALL
    SELECT 'time', start::DATE::VARCHAR, count(*), count(*) FILTER (is_new) FROM facts GROUP BY start
)
SELECT table_name, key_value, sum(every - newer)::BIGINT AS old_rows, sum(newer)::BIGINT AS new_rows,
       sum(greatest(every - 2 * newer, 0))::BIGINT AS removed_rows,
       sum(greatest(2 * newer - every, 0))::BIGINT AS added_rows
FROM copies
GROUP BY table_name, key_value
HAVING bool_or(every <> 2 * newer)

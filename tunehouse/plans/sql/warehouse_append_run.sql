-- uses: stage_songs, enlarged_events, all_plays
WITH songs AS (
    SELECT *, false AS is_delivered FROM staging_songs UNION ALL BY NAME SELECT *, true AS is_delivered FROM stage_songs
),
facts AS (
    SELECT ms // 1000 AS start, userid, level, song_id, artist_id, sessionid, location, useragent
    FROM enlarged_events e JOIN songs s ON s.title = e.song AND s.artist_name = e.artist AND s.duration = e.seconds
    WHERE page = 'NextSong' AND userid IS NOT NULL AND sessionid IS NOT NULL AND ms IS NOT NULL
),
growth(table_name, rows_before, appended, distinct_rows) AS (
    SELECT 'staging_events', count(*) FILTER (NOT is_delivered), count(*) FILTER (is_delivered),
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (is_delivered) FROM enlarged_events))
    FROM enlarged_events
    UNION ALL
    SELECT 'staging_songs', count(*) FILTER (NOT is_delivered), count(*) FILTER (is_delivered),
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (is_delivered) FROM songs))
    FROM songs
    UNION ALL
    SELECT 'songplay', (SELECT count(*) FROM all_plays), count(*), count(DISTINCT facts) FROM facts
    UNION ALL
    SELECT 'users', count(*) FILTER (NOT is_delivered), count(*),
           count(DISTINCT (userid, firstname, lastname, gender, level))
    FROM enlarged_events
    WHERE userid IS NOT NULL
    UNION ALL
    SELECT 'song', count(*) FILTER (NOT is_delivered), count(*),
           count(DISTINCT (song_id, title, artist_id, year, duration))
    FROM songs
    UNION ALL
    SELECT 'artist', count(*) FILTER (NOT is_delivered), count(*),
           count(DISTINCT (artist_id, artist_name, artist_location, artist_latitude, artist_longitude))
    FROM songs
    UNION ALL
    SELECT 'time', (SELECT count(*) FROM all_plays), (SELECT count(*) FROM all_plays) + count(*), count(DISTINCT start)
    FROM facts
)
SELECT table_name, rows_before, rows_before + appended AS rows_after, distinct_rows FROM growth

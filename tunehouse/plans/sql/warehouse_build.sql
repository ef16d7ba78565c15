-- uses: stage_events, stage_songs, enlarged_events
WITH facts AS (
    SELECT e.*
    FROM enlarged_events e
    JOIN stage_songs s ON s.title = e.song AND s.artist_name = e.artist AND s.duration = e.seconds
    WHERE is_delivered AND page = 'NextSong' AND userid IS NOT NULL AND sessionid IS NOT NULL AND ms IS NOT NULL
)
SELECT 'staging_events' AS table_name, count(*) AS row_count,
       (18 * count(*) - coalesce(sum(filled), 0))::BIGINT AS null_cells, count(DISTINCT ts) AS distinct_keys
FROM (SELECT ts, list_count([*COLUMNS(*)]) AS filled FROM stage_events)
UNION ALL
SELECT 'staging_songs', count(*),
       8 * count(*) - count(artist_latitude) - count(artist_location) - count(artist_longitude) - count(artist_name)
                    - count(duration) - count(num_songs) - count(title) - count(year),
       count(DISTINCT song_id)
FROM stage_songs
UNION ALL
SELECT 'songplay', count(*), 3 * count(*) - count(level) - count(location) - count(useragent), count(*) FROM facts
UNION ALL
SELECT 'users', count(*), 4 * count(*) - count(firstname) - count(lastname) - count(gender) - count(level),
       count(DISTINCT userid)
FROM stage_events
WHERE userid IS NOT NULL
UNION ALL
SELECT 'song', count(*), 3 * count(*) - count(title) - count(year) - count(duration), count(DISTINCT song_id)
FROM stage_songs
UNION ALL
SELECT 'artist', count(*),
       4 * count(*) - count(artist_name) - count(artist_location) - count(artist_latitude) - count(artist_longitude),
       count(DISTINCT artist_id)
FROM stage_songs
UNION ALL
SELECT 'time', count(*), 0, count(DISTINCT ms // 1000) FROM facts

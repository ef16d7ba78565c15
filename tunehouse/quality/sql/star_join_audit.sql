-- uses: all_plays
WITH joined(dimension, copies) AS (
    SELECT 'users', (SELECT count(*) FROM staging_events WHERE userid = p.user_id) FROM all_plays p
    UNION ALL
    SELECT 'song', (SELECT count(*) FROM staging_songs WHERE song_id = p.song_id) FROM all_plays p
    UNION ALL
    SELECT 'artist', (SELECT count(*) FROM staging_songs WHERE artist_id = p.artist_id) FROM all_plays p
    UNION ALL
    SELECT 'time', count(*) OVER (PARTITION BY start_time) FROM all_plays
)
SELECT dimension, count(*) AS plays, count(*) FILTER (copies = 0) AS orphan_plays, avg(copies) AS fan_out,
       max(copies) AS max_fan_out
FROM joined
GROUP BY dimension

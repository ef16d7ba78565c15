-- uses: stage_events, stage_songs, all_plays, appended_plays
WITH unseen AS (FROM stage_events EXCEPT FROM staging_events),
new_songs AS (SELECT DISTINCT * FROM stage_songs WHERE song_id NOT IN (SELECT song_id FROM staging_songs))
SELECT 'staging_events' AS table_name, (SELECT count(*) FROM staging_events) AS rows_before, count(*) AS rows_added
FROM unseen
UNION ALL
SELECT 'users', (SELECT count(userid) FROM staging_events), count(userid) FROM unseen
UNION ALL
SELECT unnest(['staging_songs', 'song', 'artist']), (SELECT count(*) FROM staging_songs), count(*) FROM new_songs
UNION ALL
SELECT unnest(['songplay', 'time']), (SELECT count(*) FROM all_plays), count(*) FROM appended_plays

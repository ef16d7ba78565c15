SELECT 'staging_events' AS table_name, count(*) AS row_count, count(DISTINCT ts) AS distinct_keys,
       min(ts) AS min_key, max(ts) AS max_key, 0::BIGINT AS split_keys, 0::BIGINT AS unsorted_files
FROM staging_events
UNION ALL
SELECT 'staging_songs', count(*), count(DISTINCT artist_id), min(artist_id), max(artist_id), 0, 0
FROM staging_songs

-- uses: songplay_rows, songplay_rejects, users_dim, song_dim, artist_dim
WITH listed AS (SELECT DISTINCT userid AS id FROM erasure_requests WHERE userid <> ''),
judged_errors AS (
    SELECT e, NOT EXISTS (
        SELECT 1 FROM listed
        WHERE contains(regexp_replace(raw_line, '"userId" *: *', '"userId":', 'g'), '"userId":"' || id || '"')
           OR list_contains(regexp_extract_all(raw_line, '"userId" *: *([0-9]+)', 1), id)
    ) AS stays
    FROM load_error_log e
),
figures(table_name, rows_before, rows_after, distinct_rows) AS (
    SELECT 'staging_events', count(*), count(*) FILTER (id IS NULL), count(DISTINCT t) FILTER (id IS NULL)
    FROM staging_events t LEFT JOIN listed ON id = userid
    UNION ALL SELECT 'songplay', count(*), count(*) FILTER (id IS NULL), count(DISTINCT t) FILTER (id IS NULL)
    FROM songplay_rows t LEFT JOIN listed ON id = user_id
    UNION ALL SELECT 'time', count(*), count(*) FILTER (id IS NULL), count(DISTINCT start_time) FILTER (id IS NULL)
    FROM songplay_rows LEFT JOIN listed ON id = user_id
    UNION ALL SELECT 'songplay_rejects', count(*), count(*) FILTER (id IS NULL), count(DISTINCT t) FILTER (id IS NULL)
    FROM songplay_rejects t LEFT JOIN listed ON id = user_id
    UNION ALL SELECT 'users', count(*), count(*) FILTER (id IS NULL), count(DISTINCT t) FILTER (id IS NULL)
    FROM users_dim t LEFT JOIN listed ON id = user_id
    UNION ALL SELECT 'load_error_log', count(*), count(*) FILTER (stays), count(DISTINCT e) FILTER (stays)
    FROM judged_errors
    UNION ALL SELECT 'staging_songs', count(*), count(*), count(DISTINCT t) FROM staging_songs t
    UNION ALL SELECT 'song', count(*), count(*), count(DISTINCT t) FROM song_dim t
    UNION ALL SELECT 'artist', count(*), count(*), count(DISTINCT t) FROM artist_dim t
)
SELECT *, 0::BIGINT AS altered_rows FROM figures

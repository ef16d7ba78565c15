-- uses: songplay_rows
WITH figures(table_name, stored, distinct_rows, null_cells) AS (
    SELECT 'staging_events', count(*), count(DISTINCT t), 18 * count(*) - sum(list_count([*COLUMNS(*)]))
    FROM staging_events t
    UNION ALL
    SELECT 'staging_songs', count(*), count(DISTINCT t),
           8 * count(*) - count(artist_latitude) - count(artist_location) - count(artist_longitude) - count(artist_name)
                        - count(duration) - count(num_songs) - count(title) - count(year)
    FROM staging_songs t
    UNION ALL
    SELECT 'songplay', count(*), count(DISTINCT t), 3 * count(*) - count(level) - count(location) - count(user_agent)
    FROM songplay_rows t
)
SELECT table_name, stored AS rows_before, stored AS rows_after, distinct_rows, null_cells::BIGINT AS null_cells,
       0::BIGINT AS changed_rows, 0::BIGINT AS unsorted_files, 0::BIGINT AS surplus_files
FROM figures

-- uses: songplay_rows, users_dim, song_dim, artist_dim
SELECT 'songplay' AS table_name, count(*) AS row_count,
       3 * count(*) - count(level) - count(location) - count(user_agent) AS null_cells, count(*) AS distinct_keys
FROM songplay_rows
UNION ALL
SELECT 'users', count(*), 4 * count(*) - count(first_name) - count(last_name) - count(gender) - count(level),
       count(DISTINCT user_id)
FROM users_dim
UNION ALL
SELECT 'song', count(*), 3 * count(*) - count(title) - count(year) - count(duration), count(DISTINCT song_id)
FROM song_dim
UNION ALL
SELECT 'artist', count(*), 4 * count(*) - count(name) - count(location) - count(latitude) - count(longitude),
       count(DISTINCT artist_id)
FROM artist_dim
UNION ALL
SELECT 'time', count(*), 0, count(DISTINCT start_time) FROM songplay_rows

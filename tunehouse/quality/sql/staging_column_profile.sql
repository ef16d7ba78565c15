-- A row of weight 0 gives the columns of an empty table their rows too.
WITH event_rows AS (SELECT *, 1 AS weight FROM staging_events UNION ALL BY NAME SELECT 0 AS weight),
song_rows AS (SELECT *, 1 AS weight FROM staging_songs UNION ALL BY NAME SELECT 0 AS weight),
cells AS (
    SELECT 'staging_events' AS table_name, column_name, weight, true AS is_text, text, NULL::DOUBLE AS number
    FROM event_rows UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
    UNION ALL
    SELECT 'staging_songs', column_name, weight, true, text, NULL
    FROM song_rows
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (artist_id, artist_location, artist_name, song_id, title))
    UNION ALL
    SELECT 'staging_songs', column_name, weight, false, NULL, number
    FROM song_rows
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (artist_latitude, artist_longitude, duration, num_songs, year))
)
SELECT table_name,
       column_name,
       count(*) FILTER (weight = 1) AS row_count,
       row_count - count(text) - count(number) AS null_count,
       count(DISTINCT text) + count(DISTINCT number) AS distinct_count,
       IF(is_text, count(*) FILTER (text = ''), NULL) AS empty_count,
       max(strlen(text))::INT AS max_bytes,
       min(number) FILTER (isfinite(number)) AS min_value,
       max(number) FILTER (isfinite(number)) AS max_value
FROM cells
GROUP BY table_name, column_name, is_text

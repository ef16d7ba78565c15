-- uses: mapped_values, staging_columns
WITH records AS (
    SELECT map_name, object_key, line_no, list(text ORDER BY path_no) AS v
    FROM mapped_values JOIN staging_columns USING (target_table, path_no)
    WHERE target_table = 'staging_songs' AND path_count = 10
    GROUP BY map_name, object_key, line_no
    HAVING bool_and(CASE WHEN text IS NULL THEN NOT is_required
                         WHEN type = 'string' THEN strlen(text) <= 256
                         WHEN NOT regexp_full_match(text, pattern) THEN false
                         WHEN type = 'int' THEN TRY_CAST(text AS INT) IS NOT NULL
                         ELSE isfinite(TRY_CAST(text AS DOUBLE)) IS TRUE END)
)
SELECT map_name, object_key, line_no, v[1] AS artist_id, v[2]::DOUBLE AS artist_latitude, v[3] AS artist_location,
       v[4]::DOUBLE AS artist_longitude, v[5] AS artist_name, v[6]::DOUBLE AS duration, v[7]::INT AS num_songs,
       v[8] AS song_id, v[9] AS title, v[10]::INT AS year
FROM records

WITH files AS (
    SELECT object_key, count(*) AS line_count, sum(strlen(raw_line) + 1)::BIGINT AS byte_count
    FROM (SELECT object_key, raw_line FROM log_lines UNION ALL SELECT object_key, raw_line FROM song_lines)
    GROUP BY object_key
)
SELECT object_key,
       size_bytes AS listed_bytes,
       coalesce(line_count, 0) AS lines_read,
       coalesce(byte_count, 0) AS bytes_read,
       CASE WHEN size_bytes IS NULL THEN 'unlisted'
            WHEN lines_read = 0 AND size_bytes = 0 THEN 'empty'
            WHEN lines_read = 0 THEN 'unread'
            WHEN bytes_read <> size_bytes THEN 'size_differs'
            ELSE 'ok' END AS status
FROM source_objects FULL JOIN files USING (object_key)

-- uses: checked_lines, accepted_events
SELECT object_key, count(*) FILTER (NOT is_rejected) AS staged_rows, count(*) FILTER (page = 'NextSong') AS listens,
       count(*) FILTER (is_rejected) AS rejected_lines
FROM checked_lines LEFT JOIN accepted_events USING (object_key, line_no)
WHERE target_table = 'staging_events'
GROUP BY object_key

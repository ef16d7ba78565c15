-- uses: checked_lines
SELECT target_table,
       max_errors::BIGINT AS max_errors,
       count(line_no) AS lines_read,
       count(*) FILTER (is_rejected) AS lines_rejected,
       IF(lines_rejected > max_errors, 'failed', 'loaded') AS status,
       IF(status = 'failed', 0, lines_read - lines_rejected) AS rows_committed
FROM (
    VALUES ('staging_events', 0), ('staging_events', 100000), ('staging_songs', 0), ('staging_songs', 100000)
) AS attempts(target_table, max_errors)
LEFT JOIN checked_lines USING (target_table)
GROUP BY target_table, max_errors

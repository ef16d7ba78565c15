-- Every line that is not blank, with its document if it is a strictly valid JSON object.
-- DuckDB's parser also allows trailing commas, NaN and Infinity, which are looked for outside strings.
SELECT *,
       CASE WHEN json_valid(raw_line)
             AND regexp_matches(raw_line, '^\s*\{')
             AND NOT regexp_matches(regexp_replace(raw_line, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
            THEN raw_line END AS document
FROM (
    SELECT 'staging_events' AS target_table, object_key, line_no, raw_line FROM log_lines
    UNION ALL
    SELECT 'staging_songs', object_key, line_no, raw_line FROM song_lines
)
WHERE trim(raw_line, ' ') <> ''

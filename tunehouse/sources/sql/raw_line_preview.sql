SELECT object_key, line_no, raw_line
FROM (FROM log_lines UNION ALL BY NAME FROM song_lines)
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY line_no, raw_line) <= 3

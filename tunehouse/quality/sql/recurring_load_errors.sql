SELECT colname,
       err_code,
       count(*) AS errors,
       count(DISTINCT load_id) AS loads,
       count(DISTINCT filename) AS files,
       count(DISTINCT (filename, line_number)) AS failed_lines,
       count(DISTINCT (filename, line_number)) FILTER (attempts > 1) AS recurring_lines,
       min(starttime) AS first_seen,
       max(starttime) AS last_seen
FROM (
    SELECT *, count(DISTINCT load_id) OVER (PARTITION BY colname, err_code, filename, line_number) AS attempts
    FROM load_error_log
)
GROUP BY ALL

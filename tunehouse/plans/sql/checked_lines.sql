-- uses: checked_fields
SELECT target_table, object_key, line_no, list(text ORDER BY path_no) AS v, count(err_code) > 0 AS is_rejected
FROM checked_fields
GROUP BY ALL

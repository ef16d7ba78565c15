-- uses: line_faults, checked_lines
WITH judged AS (
    SELECT *, bool_and(err_code IN ('too_long', 'bad_number')) OVER (PARTITION BY target_table, filename, line_no) AS mends
    FROM line_faults
),
staged AS (
    SELECT target_table, object_key, line_no FROM checked_lines WHERE NOT is_rejected
    UNION SELECT target_table, filename, line_no FROM judged WHERE mends
)
SELECT target_table, filename, line_no, colname, err_code, IF(mends, 'loaded', 'rejected') AS outcome,
       CASE WHEN mends AND err_code = 'too_long'
            THEN [left(raw_field_value, n) FOR n IN range(257) IF strlen(left(raw_field_value, n)) <= 256][-1]
       END AS loaded_value,
       table_rows
FROM judged JOIN (SELECT target_table, count(*) AS table_rows FROM staged GROUP BY ALL) USING (target_table)

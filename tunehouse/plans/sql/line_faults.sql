-- uses: checked_fields
SELECT DISTINCT target_table, object_key AS filename, line_no,
       IF(err_code = 'malformed', '', colname) AS colname,
       IF(err_code = 'malformed', NULL, type) AS type,
       raw_line, text AS raw_field_value, err_code
FROM checked_fields
WHERE err_code IS NOT NULL

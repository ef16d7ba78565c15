SELECT starttime, filename, line_number, colname, type, position, raw_line, raw_field_value, err_code, err_reason
FROM load_error_log
ORDER BY starttime DESC, filename, line_number, colname, type, position, raw_line, raw_field_value, err_code, err_reason
LIMIT 4

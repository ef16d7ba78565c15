-- uses: recent_load_errors
SELECT colname, type, raw_field_value, err_reason FROM recent_load_errors

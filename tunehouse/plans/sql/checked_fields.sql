-- uses: delivered_lines, staging_columns
SELECT l.*, c.path_no, c.colname, c.type, json_extract_string(document, '$.' || json_key) AS text,
       CASE WHEN document IS NULL THEN 'malformed'
            WHEN text IS NULL THEN IF(is_required, 'missing_required', NULL)
            WHEN type = 'string' THEN IF(strlen(text) > 256, 'too_long', NULL)
            WHEN NOT regexp_full_match(text, pattern) THEN 'bad_number'
            WHEN type = 'int' AND TRY_CAST(text AS INT) IS NULL THEN 'bad_number'
            WHEN isfinite(TRY_CAST(text AS DOUBLE)) IS NOT TRUE THEN 'bad_number' END AS err_code
FROM delivered_lines l JOIN staging_columns c USING (target_table)
WHERE starts_with(object_key, key_prefix)

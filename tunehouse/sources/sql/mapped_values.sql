-- uses: delivered_lines, map_paths
SELECT p.map_name, p.target_table, p.path_count, p.path_no, l.object_key, l.line_no,
       json_extract_string(l.document, p.native_path) AS text
FROM map_paths p
JOIN delivered_lines l
  ON starts_with(l.object_key, p.key_prefix)
 AND (l.target_table = 'staging_events') = (p.target_table = 'staging_events')
WHERE l.document IS NOT NULL

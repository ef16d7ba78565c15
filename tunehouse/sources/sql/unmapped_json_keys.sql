-- uses: delivered_lines, map_paths
WITH seen AS (
    SELECT map_name, object_key, unnest(json_keys(document)) AS json_key
    FROM path_maps m
    JOIN delivered_lines l
      ON starts_with(object_key, key_prefix)
     AND (l.target_table = 'staging_events') = (m.target_table = 'staging_events')
)
SELECT map_name, json_key, count(*) AS records, min(object_key) AS first_file
FROM seen
WHERE NOT EXISTS (
    FROM map_paths p
    WHERE p.map_name = seen.map_name AND starts_with(native_path, '$."' || json_key || '"')
)
GROUP BY ALL

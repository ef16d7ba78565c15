-- Every path of every map, also in DuckDB's spelling, which is null for a path of an unknown form.
SELECT map_name, target_table, key_prefix, len(jsonpaths) AS path_count, path_no::INT AS path_no, json_path,
       CASE WHEN regexp_full_match(json_path, '\$(\[''[^'']*''\]|\[[0-9]+\])+')
            THEN regexp_replace(json_path, '\[''([^'']*)''\]', '."\1"', 'g') END AS native_path
FROM path_maps, unnest(jsonpaths) WITH ORDINALITY AS paths(json_path, path_no)

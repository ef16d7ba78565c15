-- uses: map_paths, mapped_values
SELECT map_name, path_no, json_path, count(line_no) AS records, count(text) AS found,
       count(line_no) > 0 AND count(text) = 0 AS is_dead
FROM map_paths LEFT JOIN mapped_values USING (map_name, path_no)
GROUP BY ALL

-- uses: delivered_lines
WITH records AS (SELECT * FROM delivered_lines WHERE target_table = 'staging_songs' AND document IS NOT NULL),
entries AS (SELECT object_key, line_no, entry.key, entry.type FROM records, json_each(document) entry),
filled AS (SELECT object_key, line_no, count(*) AS fields FROM entries WHERE type <> 'NULL' GROUP BY ALL)
SELECT row_number() OVER (ORDER BY object_key, line_no) - 1 AS row_index,
       object_key,
       line_no,
       document ->> 'song_id' AS song_id,
       document ->> 'title' AS title,
       coalesce(fields, 0)::INT AS filled_fields,
       ((SELECT count(DISTINCT key) FROM entries) - coalesce(fields, 0))::INT AS empty_fields
FROM records LEFT JOIN filled USING (object_key, line_no)

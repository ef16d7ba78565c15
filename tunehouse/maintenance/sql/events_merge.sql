-- uses: accepted_events
WITH delivered AS (
    SELECT object_key, line_no, to_json([*COLUMNS(* EXCLUDE (object_key, line_no))])::VARCHAR AS event
    FROM accepted_events
),
judged AS (
    SELECT object_key,
           event IN (SELECT to_json([*COLUMNS(*)])::VARCHAR FROM staging_events) AS is_staged,
           row_number() OVER (PARTITION BY event ORDER BY object_key, line_no) = 1 AS is_first
    FROM delivered
)
SELECT object_key,
       count(*) AS accepted,
       count(*) FILTER (is_staged) AS already_staged,
       count(*) FILTER (NOT is_staged AND is_first) AS inserted,
       count(*) FILTER (NOT is_staged AND NOT is_first) AS repeated
FROM judged
GROUP BY ALL

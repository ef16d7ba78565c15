-- uses: delivered_lines
SELECT object_key, document ->> 'userId' AS user_id, count(*) AS line_count
FROM delivered_lines
WHERE target_table = 'staging_events' AND document IS NOT NULL
GROUP BY ALL

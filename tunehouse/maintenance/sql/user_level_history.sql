-- uses: enlarged_events
WITH instants AS (
    SELECT userid AS user_id, event_time, max(level) AS level
    FROM enlarged_events
    WHERE userid <> '' AND level <> '' AND ms IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT * FROM instants QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY event_time)
)
SELECT user_id, (row_number() OVER in_order)::INT AS version, level, event_time AS valid_from,
       lead(event_time) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time)

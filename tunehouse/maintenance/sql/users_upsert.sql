-- uses: enlarged_events, current_users
WITH merged AS (
    SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level, event_time AS updated_at
    FROM enlarged_events
    WHERE userid <> '' AND ms IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY userid
        ORDER BY ms DESC, level DESC NULLS LAST, firstname DESC NULLS LAST, lastname DESC NULLS LAST,
                 gender DESC NULLS LAST
    ) = 1
)
SELECT merged.*,
       CASE WHEN earlier.user_id IS NULL THEN 'inserted'
            WHEN merged IS DISTINCT FROM earlier THEN 'updated'
            ELSE 'unchanged' END AS change
FROM merged LEFT JOIN current_users earlier ON earlier.user_id = merged.user_id

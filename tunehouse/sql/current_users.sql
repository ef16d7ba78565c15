-- uses: user_events
SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level, event_time AS updated_at
FROM user_events
QUALIFY row_number() OVER (
    PARTITION BY userid
    ORDER BY ms DESC, level DESC NULLS LAST, firstname DESC NULLS LAST, lastname DESC NULLS LAST, gender DESC NULLS LAST
) = 1

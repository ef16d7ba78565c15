SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level
FROM staging_events
WHERE userid IS NOT NULL

-- uses: current_users, user_events
SELECT user_id, first_name, last_name, gender, level, first_seen, updated_at AS last_seen, events
FROM current_users
JOIN (SELECT userid AS user_id, min(event_time) AS first_seen, count(*) AS events FROM user_events GROUP BY userid)
USING (user_id)

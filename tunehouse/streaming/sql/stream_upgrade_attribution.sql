-- uses: user_events
SELECT s.userid AS user_id, s.event_time AS submitted_at, count(v.ms) AS views, max(v.event_time) AS last_view_at
FROM (SELECT DISTINCT userid, ms, event_time FROM user_events WHERE page = 'Submit Upgrade') s
LEFT JOIN (SELECT DISTINCT userid, ms, event_time FROM user_events WHERE page = 'Upgrade') v
  ON v.userid = s.userid AND v.ms BETWEEN s.ms - 3600000 AND s.ms
GROUP BY ALL

-- uses: user_events
WITH visits AS (
    SELECT *, visited = min(visited) OVER (PARTITION BY userid) AS is_first
    FROM (SELECT DISTINCT userid, event_time::DATE AS visited FROM user_events)
)
SELECT activity_date,
       count(*) FILTER (visited = activity_date) AS daily_users,
       count(DISTINCT userid) FILTER (visited > activity_date - 7) AS weekly_users,
       count(DISTINCT userid) AS monthly_users,
       count(*) FILTER (visited = activity_date AND is_first) AS new_users,
       daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT visited AS activity_date FROM visits)
JOIN visits ON visited BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date

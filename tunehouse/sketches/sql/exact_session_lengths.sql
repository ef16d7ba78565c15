-- uses: user_events
SELECT week_start, is_paid, list(span ORDER BY span) AS lengths
FROM (
    SELECT date_trunc('week', min(event_time))::DATE AS week_start, count(*) FILTER (level = 'paid') > 0 AS is_paid,
           (max(ms) - min(ms)) / 1000 AS span
    FROM user_events
    WHERE sessionid IS NOT NULL
    GROUP BY userid, sessionid
)
GROUP BY ALL

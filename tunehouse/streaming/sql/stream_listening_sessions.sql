-- uses: user_events
WITH listens AS (
    SELECT *, ms - lag(ms) OVER (PARTITION BY userid ORDER BY ms) > 30 * 60000 AS after_pause
    FROM user_events
    WHERE page = 'NextSong'
)
SELECT userid AS user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS listens,
       count(*) FILTER (level = 'paid') AS paid_listens
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY userid ORDER BY ms) AS pauses FROM listens)
GROUP BY userid, pauses

-- uses: user_events
WITH step_1 AS (
    SELECT userid, min(ms) AS ms_1 FROM user_events WHERE page = 'NextSong' AND level = 'free' GROUP BY userid
),
step_2 AS (
    SELECT userid, min(ms) AS ms_2
    FROM user_events JOIN step_1 USING (userid)
    WHERE page = 'Upgrade' AND ms > ms_1
    GROUP BY userid
),
step_3 AS (
    SELECT userid, min(ms) AS ms_3
    FROM user_events JOIN step_2 USING (userid)
    WHERE page = 'Submit Upgrade' AND ms > ms_2
    GROUP BY userid
),
step_4 AS (
    SELECT userid, min(ms) AS ms_4
    FROM user_events JOIN step_3 USING (userid)
    WHERE page = 'NextSong' AND level = 'paid' AND ms > ms_3
    GROUP BY userid
)
SELECT date_trunc('week', epoch_ms(ms_1))::DATE AS entry_week, count(*) AS listened_free, count(ms_2) AS viewed,
       count(ms_3) AS submitted, count(ms_4) AS listened_paid, median((ms_3 - ms_1) / 3600000) AS median_hours
FROM step_1 LEFT JOIN step_2 USING (userid) LEFT JOIN step_3 USING (userid) LEFT JOIN step_4 USING (userid)
GROUP BY ALL

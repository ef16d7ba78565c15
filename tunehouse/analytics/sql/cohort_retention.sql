-- uses: user_events
WITH weeks AS (SELECT DISTINCT userid, date_trunc('week', event_time)::DATE AS week_start FROM user_events),
cohorts AS (
    SELECT userid, min(week_start) AS cohort_week, count(*) OVER (PARTITION BY min(week_start)) AS cohort_size
    FROM weeks
    GROUP BY userid
)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS weeks_since, count(*) AS active_users, cohort_size,
       count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (userid)
GROUP BY cohort_week, weeks_since, cohort_size

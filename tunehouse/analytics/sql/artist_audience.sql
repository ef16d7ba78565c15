-- uses: all_plays
WITH dated AS (
    SELECT *, date_trunc('month', start_time)::DATE AS play_month,
           min(play_month) OVER (PARTITION BY artist_id, user_id) AS first_month
    FROM all_plays
)
SELECT artist_id, play_month, count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
       sum(duration) AS seconds_played, count(DISTINCT nullif(user_id, '')) AS listeners,
       count(DISTINCT nullif(user_id, '')) FILTER (play_month = first_month) AS new_listeners
FROM dated
GROUP BY artist_id, play_month

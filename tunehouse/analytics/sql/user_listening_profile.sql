-- uses: all_plays
WITH favourites AS (
    SELECT user_id, artist_id AS top_artist_id, count(*) AS top_artist_plays
    FROM all_plays
    GROUP BY user_id, artist_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist_id) = 1
),
dates AS (
    SELECT user_id, played - (row_number() OVER (PARTITION BY user_id ORDER BY played))::INT AS streak
    FROM (SELECT DISTINCT user_id, start_time::DATE AS played FROM all_plays)
),
streaks AS (
    SELECT user_id, sum(span)::INT AS active_days, max(span)::INT AS longest_streak
    FROM (SELECT user_id, count(*) AS span FROM dates GROUP BY user_id, streak)
    GROUP BY user_id
)
SELECT user_id, count(*) AS plays, count(DISTINCT song_id) AS songs, count(DISTINCT artist_id) AS artists,
       sum(duration) AS seconds_played, top_artist_id, top_artist_plays, active_days, longest_streak
FROM all_plays JOIN favourites USING (user_id) JOIN streaks USING (user_id)
WHERE user_id <> ''
GROUP BY ALL

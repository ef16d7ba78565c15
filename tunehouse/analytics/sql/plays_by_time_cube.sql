-- uses: all_plays
SELECT grouping(weekday, hour, level)::INT AS rolled_up, weekday, hour, level, count(*) AS plays,
       count(DISTINCT nullif(user_id, '')) AS listeners
FROM (SELECT *, dayofweek(start_time)::INT AS weekday, hour(start_time)::INT AS hour FROM all_plays)
GROUP BY CUBE (weekday, hour, level)
HAVING count(*) > 0

-- uses: all_plays
SELECT artist_id, coalesce(strftime(start_time, '%Y-%m'), 'all') AS period, count(*) AS plays,
       count(DISTINCT user_id) AS listeners
FROM all_plays
WHERE user_id <> ''
GROUP BY artist_id, ROLLUP (strftime(start_time, '%Y-%m'))

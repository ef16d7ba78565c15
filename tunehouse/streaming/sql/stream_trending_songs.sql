-- uses: all_plays
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, song_id))::INT AS song_rank,
       song_id, count(*) AS plays
FROM (SELECT song_id, epoch_ms((ms // 21600000 - unnest([0, 1, 2, 3])) * 21600000) AS window_start FROM all_plays)
GROUP BY window_start, song_id
QUALIFY song_rank <= 10

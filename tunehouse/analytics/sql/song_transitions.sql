-- uses: song_steps
SELECT from_song_id, to_song_id, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_song_id) AS probability,
       (row_number() OVER (PARTITION BY from_song_id ORDER BY count(*) DESC, to_song_id))::INT AS next_rank
FROM song_steps
WHERE to_song_id IS NOT NULL
GROUP BY from_song_id, to_song_id

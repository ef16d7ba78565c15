-- uses: song_steps, song_transitions
WITH RECURSIVE nodes AS (
    SELECT from_song_id AS song_id, count(to_song_id) = 0 AS is_dead_end, count(*) OVER () AS n
    FROM song_steps
    GROUP BY from_song_id
),
scores AS (
    SELECT 0 AS step, song_id, is_dead_end, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, song_id, is_dead_end,
           0.15 / count(*) OVER ()
         + 0.85 * (coalesce(received, 0) + sum(IF(is_dead_end, score, 0)) OVER () / count(*) OVER ())
    FROM scores
    LEFT JOIN (
        SELECT to_song_id, sum(score * probability) AS received
        FROM scores JOIN song_transitions ON from_song_id = song_id
        GROUP BY to_song_id
    ) ON to_song_id = song_id
    WHERE step < 20
)
SELECT song_id, score FROM scores WHERE step = 20

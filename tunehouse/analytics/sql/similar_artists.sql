-- uses: all_plays
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY artist_id) AS listeners
    FROM (SELECT DISTINCT artist_id, user_id FROM all_plays WHERE user_id <> '')
),
pairs AS (
    SELECT a.artist_id, b.artist_id AS similar_artist_id, count(*) AS shared_listeners,
           count(*) / (a.listeners + b.listeners - count(*)) AS similarity
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.artist_id <> b.artist_id
    GROUP BY a.artist_id, b.artist_id, a.listeners, b.listeners
    HAVING count(*) >= 3
)
SELECT artist_id,
       (row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, similar_artist_id))::INT AS similar_rank,
       similar_artist_id, shared_listeners, similarity
FROM pairs
QUALIFY similar_rank <= 10

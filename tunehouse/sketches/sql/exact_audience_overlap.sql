-- uses: all_plays
WITH most_played AS (
    SELECT artist_id, list(DISTINCT user_id) AS audience
    FROM all_plays
    WHERE user_id <> ''
    GROUP BY artist_id
    ORDER BY count(*) DESC, artist_id
    LIMIT 50
)
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, len(list_intersect(a.audience, b.audience)) AS shared,
       len(a.audience) + len(b.audience) - shared AS combined
FROM most_played a JOIN most_played b ON a.artist_id < b.artist_id

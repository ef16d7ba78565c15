-- uses: similar_artists
WITH RECURSIVE voters(artist_id, voter_id) AS (
    SELECT * FROM (
        SELECT artist_id, similar_artist_id FROM similar_artists
        UNION SELECT similar_artist_id, artist_id FROM similar_artists
        UNION SELECT artist_id, artist_id FROM staging_songs
    )
),
labelled AS (
    SELECT DISTINCT 0 AS step, artist_id, artist_id AS community_id FROM staging_songs
    UNION ALL
    SELECT step + 1, voters.artist_id, community_id
    FROM voters JOIN labelled ON labelled.artist_id = voter_id
    WHERE step < 10
    GROUP BY step, voters.artist_id, community_id
    QUALIFY row_number() OVER (PARTITION BY voters.artist_id ORDER BY count(*) DESC, community_id) = 1
)
SELECT artist_id, community_id, count(*) OVER (PARTITION BY community_id) AS community_size
FROM labelled
WHERE step = 10

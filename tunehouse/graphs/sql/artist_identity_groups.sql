WITH RECURSIVE names AS (
    SELECT DISTINCT artist_id, regexp_replace(trim(lower(artist_name), ' '), ' +', ' ', 'g') AS name
    FROM staging_songs
    WHERE name <> ''
),
reached AS (
    SELECT artist_id, artist_id AS other_id FROM staging_songs
    UNION
    SELECT reached.artist_id, b.artist_id
    FROM reached JOIN names a ON a.artist_id = other_id JOIN names b ON b.name = a.name
)
SELECT artist_id, min(other_id) AS group_id, count(*) AS group_size FROM reached GROUP BY artist_id

-- uses: artist_places
WITH names AS (
    SELECT artist_id, artist_name AS name
    FROM staging_songs
    WHERE artist_name <> ''
    GROUP BY artist_id, name
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, name) = 1
),
locations AS (
    SELECT artist_id, artist_location AS location
    FROM staging_songs
    WHERE artist_location <> ''
    GROUP BY artist_id, location
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, location) = 1
)
SELECT artist_id, name, location, latitude, longitude,
       count(DISTINCT nullif(artist_name, '')) AS name_variants, count(DISTINCT song_id) AS songs
FROM staging_songs
LEFT JOIN names USING (artist_id)
LEFT JOIN locations USING (artist_id)
LEFT JOIN artist_places USING (artist_id)
GROUP BY ALL

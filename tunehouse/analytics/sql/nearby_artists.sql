-- uses: artist_places
WITH pairs AS (
    SELECT a.artist_id, b.artist_id AS near_artist_id,
           sin(radians(b.latitude - a.latitude) / 2) ^ 2
         + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2 AS h,
           round(2 * 6371 * asin(sqrt(least(h, 1))), 3) AS distance_km
    -- One degree of latitude is over 100 km.
    FROM artist_places a JOIN artist_places b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
    WHERE a.artist_id <> b.artist_id
)
SELECT artist_id, (row_number() OVER (PARTITION BY artist_id ORDER BY distance_km, near_artist_id))::INT AS near_rank,
       near_artist_id, distance_km
FROM pairs
WHERE distance_km <= 50
QUALIFY near_rank <= 5

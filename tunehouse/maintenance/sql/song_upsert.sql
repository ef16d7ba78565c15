-- uses: stage_songs
WITH reduced AS (
    SELECT song_id, title, artist_id, year, duration, is_delivered
    FROM (
        SELECT *, false AS is_delivered FROM staging_songs
        UNION ALL BY NAME
        SELECT *, true AS is_delivered FROM stage_songs
    )
    QUALIFY row_number() OVER (
        PARTITION BY song_id, is_delivered
        ORDER BY year DESC NULLS LAST, title DESC NULLS LAST, artist_id DESC, duration DESC NULLS LAST
    ) = 1
)
SELECT song_id, title, artist_id, year, duration,
       CASE WHEN bool_and(is_delivered) OVER song THEN 'inserted'
            WHEN count(DISTINCT (title, artist_id, year, duration)) OVER song > 1 THEN 'updated'
            ELSE 'unchanged' END AS change
FROM reduced
WINDOW song AS (PARTITION BY song_id)
QUALIFY is_delivered = max(is_delivered) OVER song

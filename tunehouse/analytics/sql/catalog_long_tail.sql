-- uses: all_plays
WITH counts AS (
    SELECT song_id, count(ms) AS plays
    FROM (SELECT DISTINCT song_id FROM staging_songs) LEFT JOIN all_plays USING (song_id)
    GROUP BY song_id
)
SELECT song_id,
       plays,
       row_number() OVER by_plays AS song_rank,
       (sum(plays) OVER by_plays)::BIGINT AS cumulative_plays,
       cumulative_plays / nullif(sum(plays) OVER (), 0) AS cumulative_share,
       ceil(100 * song_rank / count(*) OVER ())::INT AS percentile
FROM counts
WINDOW by_plays AS (ORDER BY plays DESC, song_id)

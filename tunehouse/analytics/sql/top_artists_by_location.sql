-- uses: all_plays
SELECT location,
       (row_number() OVER (PARTITION BY location ORDER BY plays DESC, artist_id))::INT AS artist_rank,
       artist_id,
       plays,
       plays / sum(plays) OVER (PARTITION BY location) AS local_share,
       local_share / (sum(plays) OVER (PARTITION BY artist_id) / sum(plays) OVER ()) AS lift
FROM (SELECT location, artist_id, count(*) AS plays FROM all_plays WHERE location <> '' GROUP BY ALL)
QUALIFY artist_rank <= 5

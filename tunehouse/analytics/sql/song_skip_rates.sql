-- uses: user_events
WITH listens AS (
    SELECT artist, song,
           lead(ms) OVER (PARTITION BY userid, sessionid ORDER BY ms, artist, song, seconds) AS next_ms,
           (next_ms - ms) / 1000 / seconds AS share
    FROM (SELECT DISTINCT * FROM user_events)
    WHERE page = 'NextSong' AND sessionid IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL AND seconds > 0
)
SELECT artist, song, count(*) AS listens, count(share) AS judged, count(*) FILTER (share < 0.5) AS skipped,
       skipped / nullif(judged, 0) AS skip_rate, avg(IF(share > 1, 1, share)) AS mean_heard
FROM listens
GROUP BY artist, song

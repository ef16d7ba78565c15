-- uses: parsed_events
WITH playing AS (
    SELECT epoch_ms(1000 * unnest(range(ms // 1000, ms // 1000 + floor(seconds)::BIGINT))) AS instant
    FROM (SELECT DISTINCT * FROM parsed_events)
    WHERE page = 'NextSong' AND ms IS NOT NULL AND seconds BETWEEN 1 AND 86400
)
SELECT instant::DATE AS play_date, max(tracks) AS peak_listens,
       first(instant ORDER BY tracks DESC, instant) AS peak_at, sum(tracks)::BIGINT AS listen_seconds
FROM (SELECT instant, count(*) AS tracks FROM playing GROUP BY instant)
GROUP BY ALL

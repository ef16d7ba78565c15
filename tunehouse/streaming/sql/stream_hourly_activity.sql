-- uses: parsed_events
SELECT date_trunc('hour', event_time) AS hour_start,
       level,
       count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS listens,
       count(*) FILTER (regexp_full_match(status, '[45][0-9][0-9]')) AS errors,
       count(DISTINCT nullif(userid, '')) AS users
FROM (SELECT DISTINCT * FROM parsed_events WHERE ms IS NOT NULL)
GROUP BY ALL

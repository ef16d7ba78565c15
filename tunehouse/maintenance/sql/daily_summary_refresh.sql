-- uses: enlarged_events
SELECT event_time::DATE AS event_date,
       count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS listens,
       count(*) FILTER (page = 'NextSong' AND level = 'paid') AS paid_listens,
       count(DISTINCT nullif(userid, '')) AS active_users,
       bool_or(was_delivered) AS refreshed
FROM (SELECT * EXCLUDE (is_delivered), bool_or(is_delivered) AS was_delivered FROM enlarged_events GROUP BY ALL)
WHERE ms IS NOT NULL
GROUP BY ALL

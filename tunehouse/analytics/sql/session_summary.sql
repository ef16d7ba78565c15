-- uses: user_events
SELECT userid AS user_id,
       sessionid AS session_id,
       min(event_time) AS started_at,
       max(event_time) AS ended_at,
       count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS listens,
       first(page ORDER BY ms, page NULLS FIRST) AS entry_page,
       last(page ORDER BY ms, page NULLS FIRST) AS exit_page,
       coalesce(max(item) + 1 - count(DISTINCT item), 0) AS lost_events
FROM (SELECT DISTINCT *, TRY_CAST(regexp_extract(iteminsession, '^[0-9]{1,9}$') AS BIGINT) AS item FROM user_events)
WHERE sessionid IS NOT NULL
GROUP BY ALL

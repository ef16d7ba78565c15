SELECT coalesce(nullif(trim(split_part(agent, '/', 1), ' '), ''), 'unknown') AS app,
       coalesce(nullif(trim(regexp_extract(agent, '\(([^;)]*)', 1), ' '), ''), 'unknown') AS platform,
       count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS listens,
       count(DISTINCT nullif(userid, '')) AS users,
       count(*) FILTER (regexp_full_match(status, '[45][0-9][0-9]')) AS errors,
       errors / count(*) AS error_rate
FROM (SELECT *, replace(useragent, '"', '') AS agent FROM staging_events)
GROUP BY app, platform
